"""End-to-end load tests on a small dataset with hand-computed expected tables.

All names and taxpayer numbers are synthetic.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from apolaris.cli import main
from apolaris.errors import (
    BadDateError,
    EmptyExtractError,
    EmptyFactError,
    MissingColumnsError,
    RejectedLinesError,
    SavedTableError,
    SourceChangedError,
)
from apolaris.plans.claims_fact import fato_sinistros
from apolaris.plans.dimensions import DIMENSIONS, dim_cidades
from apolaris.plans.load import (
    RawFiles,
    resume_load,
    run_dimension_stage,
    run_fact_stage,
    run_full_load,
)
from apolaris.plans.policy_fact import fato_apolices
from apolaris.plans.star import FACTS
from apolaris.reports.claims_cube import summarise_city_months
from apolaris.sources.quarantine import Quarantine
from apolaris.sources.warehouse import Release, Warehouse
from tests.support import assert_rows, write_extracts, write_rows

AS_OF = datetime(2021, 6, 30, 12)

RAW_FILES = {
    "CargasCarro.csv": """ID;Marca;Modelo;Chassi;Placa;Cor
1; fiat ;uno;ch1; abc1234 ;azul
2;FIAT;palio;ch2;def5678;preto

3;ford;ka;ch3;ghi9012;branco
4;Fiat;Uno;ch4;jkl3456;prata
5;vw;gol;ch5;mno7890;verde
5;VW;GOL;ch5;MNO7890;verde
""",
    "CargasCliente.csv": """CodCliente;Nome;CPF
10; João D'Ávila ;12345678901
20;maria conceição;01234567890
10;JOAO DAVILA;12345678901
30;Weiß;98765432100
""",
    "CargasSinistro.csv": """CodSinistro;DataSinistro;Local Sinistro;Carro_CodCarro
1;15/03/2020; recife ;1
2;15/03/2020;RECIFE;1
3;1/4/2020;São Paulo;2
4;02/04/2020;;3
5;03/04/2020;natal;4
6;04/04/2020;natal;99
7;31/12/1999;Natal;5
;05/04/2020;recife;2
""",
    "CargasApolice.csv": """CodApolice;DataInicioVigencia;DataFimVigencia;Cliente_CodCliente;Carro_CodCarro
100;01/01/2019;01/01/2020;10;1
101;01/01/2021;01/01/2022;10;1
102;30/06/2020;30/06/2021;20;1
103;1/7/2020;1/7/2021;20;2
104;01/01/2020;;30;3
;01/01/2018;01/01/2019;30;5
106;01/01/2020;01/01/2021;;2
""",
}

EXPECTED = {
    "dim_carros": """id_carro;placa;data_criacao
1;ABC1234;2021-06-30
2;DEF5678;2021-06-30
3;GHI9012;2021-06-30
4;JKL3456;2021-06-30
5;MNO7890;2021-06-30""",
    "dim_carros_marcas": """marca;data_criacao;id_carro_marca
FIAT;2021-06-30;1
FORD;2021-06-30;3
VW;2021-06-30;5""",
    "dim_carros_modelos": """modelo;data_criacao;id_carro_modelo
GOL;2021-06-30;5
KA;2021-06-30;3
PALIO;2021-06-30;2
UNO;2021-06-30;1""",
    "dim_clientes": """id_cliente;nome;cpf;data_criacao
10;JOAO DAVILA;12345678901;2021-06-30
20;MARIA CONCEICAO;01234567890;2021-06-30
30;WEISS;98765432100;2021-06-30""",
    "dim_cidades": """cidade;data_criacao;id_cidade
;2021-06-30;4
NATAL;2021-06-30;5
RECIFE;2021-06-30;1
SÃO PAULO;2021-06-30;3""",
    "fato_sinistros": """sk_data;sk_cidade;sk_carro_marca;sk_carro_modelo;sk_cliente;sk_carro;qtde_sinistros;id_sinistro
19991231;5;5;5;30;5;2;1
20200315;1;1;1;10;1;2;2
20200315;1;1;1;20;1;2;3
20200401;3;1;2;20;2;1;4
20200402;4;3;3;30;3;1;5
20200405;1;1;2;20;2;0;6""",
    "fato_apolices": """sk_cliente;sk_carro;qtde_apolices;qtde_apolices_vigentes;id_apolice
10;1;2;1;1
20;1;1;1;2
20;2;1;0;3
30;3;1;0;4
30;5;0;1;5""",
}

VALID_EXTRACTS = {
    "cars": [(1, 1, "Fiat", "Uno", None, None, None, AS_OF)],
    "clients": [(10, "Ana", None, AS_OF)],
    "policies": [(100, "1/1/2020", "1/7/2021", 10, 1, AS_OF)],
    "claims": [(1, 7, "2/1/2020", "Natal", 1, AS_OF)],
}


def write_raw_files(folder: Path, files: dict[str, str] = RAW_FILES) -> RawFiles:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_text(content, encoding="latin-1")
    return RawFiles(str(folder))


def read_table_lines(release: Release, table: str) -> list[str]:
    """Return a table's CSV header and rows, in stored order for facts and sorted for dimensions."""
    part_files = sorted(
        Path(release.warehouse.root, release.tables[table]["folder"]).glob("part-*.csv")
    )
    contents = [path.read_text(encoding="utf-8").splitlines() for path in part_files]
    rows = [line for content in contents for line in content[1:]]
    return [contents[0][0], *(rows if table in FACTS else sorted(rows))]


class DiskFullWarehouse(Warehouse):
    """A warehouse that simulates a full disk after writing a fact table, leaving uncommitted files."""

    def write_files(self, df, folder):
        super().write_files(df, folder)
        if folder.endswith(FACTS):
            raise OSError("no space left")


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory) -> Release:
    return run_full_load(
        spark,
        write_raw_files(tmp_path_factory.mktemp("raw")),
        str(tmp_path_factory.mktemp("out")),
        AS_OF,
    )


@pytest.mark.parametrize("table", EXPECTED)
def test_full_load_writes_expected_files(release, table):
    assert read_table_lines(release, table) == EXPECTED[table].splitlines()


def test_calendar_has_every_day_from_2000_to_2030(release):
    header, *days = read_table_lines(release, "dim_calendario")
    assert header == "data;ano;mes;dia;nome_dia_semana;nome_mes;id_calendario"
    assert len(set(days)) == len(days) == 11323
    assert days[0] == "2000-01-01;2000;1;1;sab;Janeiro;20000101"
    assert days[-1] == "2030-12-31;2030;12;31;ter;Dezembro;20301231"
    assert "2024-03-01;2024;3;1;sex;Março;20240301" in days


def test_reports_run_on_published_release(release):
    expected = [
        (1, "RECIFE", 2020, 3, "Março", 4, 1, 2),
        (1, "RECIFE", 2020, 4, "Abril", 0, 1, 1),
        (3, "SÃO PAULO", 2020, 4, "Abril", 1, 1, 1),
        (4, None, 2020, 4, "Abril", 1, 1, 1),
    ]
    assert_rows(summarise_city_months(release), expected)


def test_cli_dimension_and_fact_stages_match_full_load(spark, tmp_path):
    folders = [write_raw_files(tmp_path / "raw").folder, str(tmp_path / "out")]
    warehouse = Warehouse(spark, folders[1])
    assert main(["facts", *folders]) == 1
    assert main(["dimensions", *folders, "--as-of", "2021-06-30T12:00"]) == 0
    dimensions = warehouse.current().tables
    assert main(["facts", *folders, "--as-of", "2021-06-30T12:00"]) == 0
    final_release = warehouse.current()
    assert dimensions.items() <= final_release.tables.items()
    assert {
        table: "\n".join(read_table_lines(final_release, table)) for table in EXPECTED
    } == EXPECTED


def test_rerun_is_idempotent_and_dimension_reload_invalidates_facts(spark, tmp_path):
    source = write_extracts(tmp_path, **VALID_EXTRACTS)
    output = str(tmp_path / "out")
    first, second = (run_full_load(spark, source, output, AS_OF) for _ in range(2))
    assert all(
        read_table_lines(first, table) == read_table_lines(second, table)
        for table in (*DIMENSIONS, *FACTS)
    )
    assert tuple(run_dimension_stage(spark, source, output).tables) == DIMENSIONS


@pytest.mark.parametrize(
    ("change", "error", "table"),
    [
        ({"cars": []}, EmptyExtractError, "cargas_carro"),
        ({"clients": []}, EmptyExtractError, "cargas_cliente"),
        ({"claims": []}, EmptyExtractError, "cargas_sinistro"),
        (
            {"claims": [*VALID_EXTRACTS["claims"], (2, 8, None, "Natal", None, AS_OF)]},
            BadDateError,
            "cargas_sinistro",
        ),
        (
            {
                "policies": [
                    *VALID_EXTRACTS["policies"],
                    (1, "31/2/2020", None, None, None, AS_OF),
                ]
            },
            BadDateError,
            "cargas_apolice",
        ),
        (
            {"policies": [(100, None, None, 10, 2, AS_OF)]},
            EmptyFactError,
            "fato_sinistros",
        ),
    ],
)
def test_strict_load_rejects_invalid_input_and_publishes_nothing(
    spark, tmp_path, change, error, table
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with pytest.raises(error, match=table):
        run_full_load(
            spark, write_extracts(tmp_path, **VALID_EXTRACTS | change), warehouse
        )
    assert not warehouse.current().tables


def test_rejected_lines_fail_strict_load_and_are_quarantined_by_lenient_load(
    spark, tmp_path
):
    claims_csv = (
        RAW_FILES["CargasSinistro.csv"].replace("\n3;", "\nx9;1/1/2020;Olinda;1\n3;")
        + "9;30/02/2020;natal;1\n"
    )
    source = write_raw_files(
        tmp_path / "raw", RAW_FILES | {"CargasSinistro.csv": claims_csv}
    )
    output = str(tmp_path / "out")
    with pytest.raises(RejectedLinesError):
        run_full_load(spark, source, output, AS_OF)
    lenient_release = run_full_load(spark, source, output, AS_OF, strict=False)
    assert (
        read_table_lines(lenient_release, "fato_sinistros")
        == EXPECTED["fato_sinistros"].splitlines()
    )
    rejected = lenient_release.quarantined("linhas_csv").select(
        "arquivo", "linha", "reason"
    )
    assert_rows(rejected, [("CargasSinistro.csv", 4, "bad_id")])
    assert_rows(
        lenient_release.quarantined("cargas_sinistro").select("cod_sinistro", "reason"),
        [(9, "bad_date")],
    )


def test_single_table_queries_apply_load_validations(
    spark, tmp_path, awkward_dir, empty_dir
):
    strict_quarantine = Quarantine(str(tmp_path), strict=True)
    for build_fact in (fato_sinistros, fato_apolices):
        with pytest.raises(BadDateError):
            build_fact(spark, awkward_dir, quarantine=strict_quarantine)
        with pytest.raises(EmptyFactError, match=build_fact.__name__):
            build_fact(spark, empty_dir)
    with pytest.raises(EmptyExtractError, match="dim_cidades"):
        dim_cidades(spark, empty_dir)


def test_fact_stage_rejects_duplicate_dimension_members(spark, tmp_path, release):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    cities = release["dim_cidades"]
    cities_with_duplicate = cities.union(cities.filter("cidade IS NULL"))
    warehouse.publish(
        {name: release[name] for name in DIMENSIONS}
        | {"dim_cidades": cities_with_duplicate}
    )
    with pytest.raises(SavedTableError, match="dim_cidades"):
        run_fact_stage(spark, write_extracts(tmp_path, **VALID_EXTRACTS), warehouse)


def test_failed_load_keeps_previous_release_and_resumes_with_original_as_of(
    spark, tmp_path
):
    source = write_extracts(tmp_path, **VALID_EXTRACTS)
    output = str(tmp_path / "out")
    previous_release = Warehouse(spark, output).publish({"old": spark.range(1)})
    with pytest.raises(OSError):
        run_full_load(spark, source, DiskFullWarehouse(spark, output), AS_OF)
    assert Warehouse(spark, output).current().tables == previous_release.tables

    resumed_release = resume_load(spark, source, output)
    attempts = {
        name: metadata["attempt"] for name, metadata in resumed_release.tables.items()
    }
    assert attempts == dict.fromkeys(DIMENSIONS, 1) | dict.fromkeys(FACTS, 2)
    assert_rows(resumed_release["fato_apolices"], [(10, 1, 1, 0, 1)])
    assert_rows(resumed_release["fato_sinistros"], [(20200102, 1, 1, 1, 10, 1, 1, 1)])
    assert resume_load(spark, source, output).number == resumed_release.number


def test_resume_fails_when_source_has_changed(spark, tmp_path):
    source = write_extracts(tmp_path, **VALID_EXTRACTS)
    output = str(tmp_path / "out")
    with pytest.raises(OSError):
        run_full_load(spark, source, DiskFullWarehouse(spark, output), AS_OF)
    write_rows(source, "cargas_sinistro", [(2, 8, "3/1/2020", "Olinda", 1, AS_OF)])
    with pytest.raises(SourceChangedError, match="cargas_sinistro"):
        resume_load(spark, source, output)


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "fato_sinistros" in capsys.readouterr().out
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "client_car_bridge",
                write_extracts(tmp_path, **VALID_EXTRACTS),
                "--output",
                output,
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(output), [(10, 1, 1, 1.0)])


def test_loads_branch_folders_with_underscore_or_dot_prefix(spark, tmp_path):
    (tmp_path / "raw" / "_norte").mkdir(parents=True)
    write_raw_files(tmp_path / "raw" / "_norte" / ".junho")
    release = run_dimension_stage(
        spark, RawFiles(str(tmp_path / "raw")), str(tmp_path / "out"), AS_OF
    )
    assert (
        read_table_lines(release, "dim_clientes")
        == EXPECTED["dim_clientes"].splitlines()
    )


def test_missing_column_in_one_file_fails_lenient_load(spark, tmp_path, awkward_rows):
    data_dir = write_extracts(tmp_path / "in é", **awkward_rows)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for table, column in [
        ("cargas_carro", "cor"),
        ("cargas_apolice", "data_fim_vigencia"),
    ]:
        folder = Path(data_dir, f"{table}.parquet")
        pq.write_table(
            pq.read_table(folder).drop_columns(column), folder / "part-1.parquet"
        )
    with pytest.raises(
        MissingColumnsError, match="cargas_apolice.data_fim_vigencia, cargas_carro.cor"
    ):
        run_full_load(spark, data_dir, warehouse, AS_OF, strict=False)
    assert not warehouse.current().tables
