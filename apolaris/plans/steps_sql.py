"""SQL equivalents of the queries in ``steps``, one constant per query."""

STRIPPED_CITIES = "SELECT linha, local_sinistro, STRIPPED(local_sinistro) AS stripped FROM cargas_sinistro"

UPPER_CASED_BRANDS = "SELECT linha, marca, CLEANED(marca) AS cleaned FROM cargas_carro"

NAMES_WITHOUT_APOSTROPHES = """
SELECT cod_cliente, nome, replace(CLEANED(nome), chr(39), '') AS without_apostrophes FROM cargas_cliente"""

FOLDED_NAMES = """-- uses: staged_clients
SELECT cod_cliente, raw_name AS nome, staged_clients.nome AS folded FROM staged_clients"""

CPFS_AS_TEXT = (
    "SELECT cod_cliente, cpf, cpf LIKE '0%' AS leading_zero FROM cargas_cliente"
)

STAMPED_CARS = "SELECT linha, id, DATE '2021-06-30' AS data_criacao FROM cargas_carro"

PARSED_CLAIM_DATES = "SELECT linha, data_sinistro, VALID_DATE(data_sinistro) AS claim_date FROM cargas_sinistro"

CLAIM_DATE_DIGITS = (
    f"SELECT *, strftime(claim_date, '%Y%m%d') AS digits FROM ({PARSED_CLAIM_DATES})"
)

CLAIM_DATE_KEYS = f"SELECT *, strftime(claim_date, '%Y%m%d')::INT AS sk_data FROM ({PARSED_CLAIM_DATES})"

CLAIM_YEARS = f"SELECT *, year(claim_date)::INT AS ano FROM ({PARSED_CLAIM_DATES})"

CLAIM_MONTHS = f"SELECT *, month(claim_date)::INT AS mes FROM ({PARSED_CLAIM_DATES})"

CLAIM_DAYS_OF_MONTH = (
    f"SELECT *, day(claim_date)::INT AS dia FROM ({PARSED_CLAIM_DATES})"
)

CLAIM_WEEKDAY_NAMES = f"""
SELECT *, ['seg', 'ter', 'qua', 'qui', 'sex', 'sab', 'dom'][isodow(claim_date)] AS nome_dia_semana
FROM ({PARSED_CLAIM_DATES})"""

CLAIM_MONTH_NAMES = f"""-- uses: dim_calendario
SELECT claims.*, nome_mes
FROM ({PARSED_CLAIM_DATES}) claims
LEFT JOIN dim_calendario ON ano = 2000 AND mes = month(claim_date) AND dia = 1"""

CLAIMS_PER_CALENDAR_DAY = """-- uses: dim_calendario, staged_claims
SELECT dim_calendario.*, count(linha) AS claim_rows
FROM dim_calendario LEFT JOIN staged_claims ON claim_date = data GROUP BY ALL"""

POLICY_EXPIRY_FLAGS = """-- uses: staged_policies
SELECT cod_apolice, data_fim_vigencia, if(end_date < TIMESTAMP '2021-06-30 12:00:00', 1, 0) AS expired_flag
FROM staged_policies"""

CAR_PLATES = "SELECT id, placa FROM cargas_carro"

POLICIES_UNDER_FACT_NAMES = """
SELECT cod_apolice, cliente_cod_cliente AS sk_cliente, carro_cod_carro AS sk_carro FROM cargas_apolice"""

CLAIMS_WITH_CITY = "SELECT *, CLEANED(local_sinistro) AS cidade FROM cargas_sinistro"

POLICIES_WITH_BOTH_KEYS = "FROM cargas_apolice WHERE cliente_cod_cliente IS NOT NULL AND carro_cod_carro IS NOT NULL"

REQUIRED_EXTRACT_SIZES = """
SELECT 'cargas_carro' AS table_name, count(*) AS row_count FROM cargas_carro
UNION ALL SELECT 'cargas_cliente', count(*) FROM cargas_cliente
UNION ALL SELECT 'cargas_sinistro', count(*) FROM cargas_sinistro"""

CLAIMS_BY_CAR_ROW = """-- uses: stage_clean_cars
SELECT s.linha, carro_cod_carro, c.linha AS car_linha, marca, modelo
FROM cargas_sinistro s LEFT JOIN stage_clean_cars c ON id = carro_cod_carro"""

CLAIMS_BY_CLIENT = """
SELECT DISTINCT linha, carro_cod_carro, cliente_cod_cliente
FROM cargas_sinistro LEFT JOIN cargas_apolice USING (carro_cod_carro)"""

CLAIM_CITY_KEYS = """-- uses: staged_claims
SELECT linha, cidade, min(linha) OVER (PARTITION BY cidade) AS sk_cidade FROM staged_claims"""

CLAIM_BRAND_KEYS = """-- uses: claim_detail
SELECT DISTINCT d.linha, sk_carro AS carro_cod_carro, car_linha, marca, sk_carro_marca
FROM claim_detail d LEFT JOIN stage_clean_cars c ON c.linha = car_linha"""

CLAIM_MODEL_KEYS = """-- uses: claim_detail
SELECT DISTINCT d.linha, sk_carro AS carro_cod_carro, car_linha, modelo, sk_carro_modelo
FROM claim_detail d LEFT JOIN stage_clean_cars c ON c.linha = car_linha"""

DISTINCT_CLIENT_ROWS = "SELECT DISTINCT cod_cliente, nome, cpf FROM cargas_cliente"

FIRST_CLAIM_OF_EACH_CITY = f"""
SELECT cidade, * EXCLUDE cidade FROM ({CLAIMS_WITH_CITY}) QUALIFY linha = min(linha) OVER (PARTITION BY cidade)"""

CAR_MODEL_KEYS = """-- uses: stage_clean_cars
SELECT linha, modelo, min(linha) OVER (PARTITION BY modelo) AS sk_carro_modelo FROM stage_clean_cars"""

COUNTED_CLAIMS = """-- uses: fato_sinistros
SELECT * EXCLUDE id_sinistro FROM fato_sinistros"""

COUNTED_POLICIES = """-- uses: fato_apolices
SELECT * EXCLUDE id_apolice FROM fato_apolices"""

COUNTED_POLICIES_IN_KEY_ORDER = f"{COUNTED_POLICIES} ORDER BY id_apolice"

NUMBERED_LINKS = """-- uses: insured_links
SELECT carro_cod_carro, cliente_cod_cliente,
       row_number() OVER (ORDER BY cliente_cod_cliente, carro_cod_carro) AS link_no
FROM insured_links"""

CLIENTS_THROUGH_CSV = """-- uses: dim_clientes
FROM dim_clientes"""

SAVED_CITIES = """-- uses: dim_cidades
FROM dim_cidades"""
