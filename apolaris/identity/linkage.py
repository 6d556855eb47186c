"""Probabilistic record linkage for clients whose taxpayer number is missing or invalid.

Clients with a valid CPF are trusted, and those that share one are the same person. They also provide training data
for a Fellegi-Sunter model, which weights evidence by its likelihood ratio between matches and non-matches.
A rare name therefore carries more weight than a common one.

Blocks are never expanded into all pairs. The most trusted record with each blocking signature represents its
block, and an untrusted client is compared with the representatives of its own blocks. If even the most selective
signature two clients share belongs to several people, the match is ambiguous and its probability is split among them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.cpf import masked_digit_variants
from apolaris.functions.text import (
    OUTLINE_STRETCHES,
    normalise_alphanumeric,
    normalise_name,
    one_edit_coarse_signatures,
    one_edit_signatures,
    coarse_signature_index,
)
from apolaris.operators.evaluation import materialise, with_columns_once
from apolaris.operators.graph import build_shared_value_edges, with_component_aggregates
from apolaris.operators.joins import (
    equi_join,
    many_to_many_join,
    lookup_join,
    salted_join,
)
from apolaris.operators.rows import all_not_null, last_per_key, union_all
from apolaris.operators.skew import HotKeys
from apolaris.plans.claims_fact import insured_links
from apolaris.quality.validation import with_cpf_status
from apolaris.session import run_concurrently
from apolaris.sources.extracts import CAR, CLIENT, CLIENTS, POLICIES

ID = "cod_cliente"
NAME_MATCH_LEVELS = ["same_name", "similar_name", "other_name"]
MAX_NAME_EDIT_DISTANCE = 2

# Survivorship order: prefer rows with a valid CPF, then rows with a name, then the latest received.
ROW_PRECEDENCE = ["trusted", "named", "recebido_em"]

# Lower bound on the expected namesakes of a name, however rare its tokens, since relatives share names.
MIN_EXPECTED_NAMESAKES = 1e-4

# Approximate probability that the nine base digits of two unrelated CPFs differ in only one position.
SIMILAR_CPF_PROBABILITY = 1e-7

# Likelihood ratio for a CPF that is not similar to the candidate's. Most invalid CPFs contain a single typo.
CPF_MISMATCH_RATIO = 0.1

# Assumed fraction of a person's ids that share an insured car. Unrelated clients do so about once per person.
SHARED_CAR_RATE = 0.05

# Bitmasks with one bit per coarse signature of an alias: low bits for the name, high bits for the CPF.
NAME_COARSE_SIGNATURE_MASK = 2 ** (2 * OUTLINE_STRETCHES) - 1
FULL_COARSE_SIGNATURE_MASK = 2 ** (3 * OUTLINE_STRETCHES) - 1


@dataclass(frozen=True)
class MatchModel:
    """Parameters estimated from trusted clients: population size, prior match odds and name agreement rates."""

    people: int
    prior_odds: float
    name_shares: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a candidate pair refers to the same person."""
        level = F.col("name_level")
        m_probability = F.coalesce(
            *[F.when(level == name, share) for name, share in self.name_shares.items()]
        )
        u_probability = F.greatest(
            "name_chance_a",
            "name_chance_b",
            F.lit(MIN_EXPECTED_NAMESAKES / self.people),
        )
        likelihood_ratios = [
            m_probability / F.when(level == "other_name", 1).otherwise(u_probability),
            F.when(F.col("close_cpf"), 1 / SIMILAR_CPF_PROBABILITY).when(
                ~F.col("close_cpf"), CPF_MISMATCH_RATIO
            ),
            F.when(F.col("shared_car"), max(1.0, SHARED_CAR_RATE * self.people)),
        ]
        odds = math.prod(
            (F.coalesce(ratio, F.lit(1.0)) for ratio in likelihood_ratios),
            start=F.lit(self.prior_odds),
        )
        return odds / (1 + odds * F.greatest("rivals", F.lit(1)))


def _name_words() -> Column:
    """Tokenise the name into words of at least three letters, dropping particles such as DE."""
    return F.regexp_extract_all("nome", F.lit("[A-Z]{3,}"), 0)


def normalise_clients(clients: DataFrame) -> DataFrame:
    """Return rows with a non-null id, with the name (``spelling``) and CPF (``number``) normalised for matching."""
    records = with_cpf_status(clients.filter(all_not_null(ID))).withColumn(
        "nome", normalise_name("nome")
    )
    return records.withColumn(
        "spelling", F.nullif(normalise_alphanumeric("nome"), F.lit(""))
    ).select(
        ID,
        (F.col("status") == "valid").alias("trusted"),
        F.col("spelling").isNotNull().alias("named"),
        "recebido_em",
        "nome",
        "spelling",
        F.when(F.col("status").isin("valid", "bad_check"), F.col("cpf_digits")).alias(
            "number"
        ),
    )


def build_client_aliases(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one ``alias`` per client id and distinct name, with the profile's CPF and the name's probability."""
    names = records.groupBy(ID, "spelling").agg(F.min("nome").alias("nome"))
    names = materialise(names.withColumn("alias", F.xxhash64(ID, "spelling")))
    with_cpf = salted_join(names, profiles.select(ID, "trusted", "number"), [ID])
    return equi_join(with_cpf, _estimate_name_probabilities(names), ["alias"], "left")


def _estimate_name_probabilities(names: DataFrame) -> DataFrame:
    """Estimate the probability that an unrelated person has each alias's name.

    Multiplies the relative frequencies of the name's token count, first token and remaining tokens.
    """
    length_and_tokens = F.array_prepend(
        _name_words(), F.array_size(_name_words()).cast("string")
    )
    features = names.select(
        "alias", F.posexplode(length_and_tokens).alias("role", "part")
    )
    features = features.withColumn("role", F.least("role", F.lit(2)))
    counts = materialise(features.groupBy("role", "part").count())
    frequencies = lookup_join(
        counts, counts.groupBy("role").agg(F.sum("count").alias("total")), ["role"]
    )
    probability = F.product(F.col("count") / F.col("total")).alias("name_chance")
    return (
        lookup_join(features, frequencies, ["role", "part"])
        .groupBy("alias")
        .agg(probability)
    )


def _join_pair_details(pairs: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Join ``details`` to both sides of each pair, suffixing the columns with ``_a`` and ``_b``."""
    joined = pairs
    for side in ("a", "b"):
        suffixed = details.toDF(
            *[side if name == key else f"{name}_{side}" for name in details.columns]
        )
        joined = salted_join(joined, suffixed, [side], hot=HotKeys.of(pairs, side))
    return joined


def _name_match_level() -> Column:
    distance = F.levenshtein("spelling_a", "spelling_b", MAX_NAME_EDIT_DISTANCE)
    return (
        F.when(distance == 0, "same_name")
        .when(distance > 0, "similar_name")
        .when(distance < 0, "other_name")
    )


def learn_match_model(profiles: DataFrame, known_links: DataFrame) -> MatchModel:
    """Fit the model on trusted clients, using add-one smoothing to handle small samples."""
    id_count = F.col("count")
    people = profiles.filter("trusted").groupBy("number").count()
    singletons, duplicates = people.agg(
        F.count_if(id_count == 1), F.sum(F.when(id_count > 1, id_count))
    ).first()
    known_pairs = _join_pair_details(known_links, profiles.select(ID, "spelling"), ID)
    level_counts = dict(known_pairs.groupBy(_name_match_level()).count().collect())

    singletons = 1 + singletons
    duplicates = 1 + (duplicates or 0)
    smoothed_counts = {
        level: 1 + level_counts.get(level, 0) for level in NAME_MATCH_LEVELS
    }
    return MatchModel(
        people=singletons + duplicates,
        prior_odds=duplicates / singletons / (singletons + duplicates),
        name_shares={
            level: count / sum(smoothed_counts.values())
            for level, count in smoothed_counts.items()
        },
    )


def prefilter_candidate_aliases(aliases: DataFrame) -> DataFrame:
    """Return the aliases of ids that share a coarse name or CPF signature with an untrusted alias.

    The ``outlines`` column is a bitmask of the shared coarse signatures. An alias has a dozen coarse signatures but
    about sixty full ones, and a full signature can only match if its coarse signature does.
    """
    spelling, cpf = F.col("spelling"), F.col("number")
    signatures = [
        F.when(spelling.isNotNull(), sig)
        for sig in one_edit_coarse_signatures(spelling)
    ]
    signatures += [
        F.when(cpf.isNotNull(), sig)
        for sig in one_edit_coarse_signatures(cpf)[:OUTLINE_STRETCHES]
    ]
    exploded = aliases.select(
        ID, "trusted", F.posexplode(F.array(*signatures)).alias("place", "outline")
    )
    exploded = exploded.filter(all_not_null("outline"))
    untrusted_keys = exploded.filter("NOT trusted").select("outline").distinct()
    matched = lookup_join(
        exploded.drop("trusted"), untrusted_keys, ["outline"], "left_semi"
    )
    masks_by_id = matched.groupBy(ID).agg(
        F.bit_or(F.expr("shiftleft(1, place)")).alias("outlines")
    )
    return materialise(
        salted_join(
            aliases.select(ID, "alias", "trusted", spelling, cpf), masks_by_id, [ID]
        )
    )


def _build_blocking_signatures(
    aliases: DataFrame, candidates: DataFrame, links: DataFrame
) -> DataFrame:
    """Build each alias's blocking signatures: exact name, similar name, similar CPF and name token per insured car.

    Name and CPF signatures are built only for ``candidates``, as selected by their ``outlines`` bitmask.
    """
    spelling = F.col("spelling")
    cpf = F.col("number")
    mask = F.col("outlines")
    named_aliases = aliases.filter(spelling.isNotNull())
    alias_cars = many_to_many_join(
        links, named_aliases.withColumn(CLIENT, F.col(ID)), [CLIENT]
    )
    name_candidates = candidates.filter(
        spelling.isNotNull() & (mask.bitwiseAND(NAME_COARSE_SIGNATURE_MASK) > 0)
    )
    cpf_candidates = candidates.filter(
        cpf.isNotNull() & (mask > NAME_COARSE_SIGNATURE_MASK)
    )
    fuzzy_name_signatures = F.filter(
        one_edit_signatures(spelling),
        lambda _, index: F.bit_get(mask, coarse_signature_index(spelling, index)) == 1,
    )

    def explode_signatures(
        df: DataFrame, kind: str, values: Column, *extra_keys: str
    ) -> DataFrame:
        exploded = df.select(
            ID, "alias", "trusted", cpf, *extra_keys, F.explode(values).alias("value")
        )
        return exploded.select(
            F.xxhash64(F.lit(kind), "value", *extra_keys).alias("signature"),
            F.lit(kind == "car").alias("shared_car"),
            ID,
            "alias",
            F.when(F.col("trusted"), cpf.cast("bigint")).alias("person"),
        )

    return union_all(
        [
            explode_signatures(name_candidates, "name", F.array(spelling)),
            explode_signatures(name_candidates, "near name", fuzzy_name_signatures),
            explode_signatures(cpf_candidates, "near CPF", masked_digit_variants(cpf)),
            explode_signatures(alias_cars, "car", _name_words(), CAR),
        ]
    )


def candidate_pairs(aliases: DataFrame, policies: DataFrame) -> DataFrame:
    """Pair each untrusted alias ``a`` with the representative ``b`` of each of its blocks.

    ``rivals`` is the minimum number of distinct trusted people across the blocks that produced the pair.
    """
    untrusted = aliases.filter("NOT trusted")
    links = materialise(insured_links(policies))
    probes = materialise(
        _build_blocking_signatures(
            untrusted,
            untrusted.withColumn("outlines", F.lit(FULL_COARSE_SIGNATURE_MASK)),
            links,
        )
    )
    probe_keys = probes.select("signature").distinct()
    trusted_first = F.struct(F.col("person").isNull(), ID, "alias")
    representatives = (
        lookup_join(
            _build_blocking_signatures(
                aliases, prefilter_candidate_aliases(aliases), links
            ),
            probe_keys,
            ["signature"],
            "left_semi",
        )
        .groupBy("signature")
        .agg(
            F.min(trusted_first).alias("best"),
            F.count_distinct("person").alias("rivals"),
        )
    )
    return materialise(
        salted_join(
            probes, representatives, ["signature"], where=F.col(ID) != F.col("best")[ID]
        )
        .groupBy(F.col("alias").alias("a"), F.col("best.alias").alias("b"))
        .agg(F.min("rivals").alias("rivals"), F.max("shared_car").alias("shared_car"))
    )


def select_best_matches(
    pairs: DataFrame, aliases: DataFrame, model: MatchModel, threshold: float
) -> DataFrame:
    """Return each untrusted client's most probable match above ``threshold``, with the supporting evidence."""
    details = aliases.select("alias", ID, "spelling", "number", "name_chance")
    compared = _join_pair_details(pairs, details, "alias").withColumns(
        {
            "name_level": _name_match_level(),
            "close_cpf": F.levenshtein("number_a", "number_b", 1) >= 0,
        }
    )
    evidence = F.concat_ws(
        ",",
        "name_level",
        *[F.when(F.col(name), name) for name in ("close_cpf", "shared_car")],
    )
    scored = with_columns_once(compared, match_probability=model.probability()).select(
        F.col(f"{ID}_a").alias(ID),
        F.col(f"{ID}_b").alias("matched_to"),
        "match_probability",
        evidence.alias("evidence"),
    )
    return last_per_key(
        scored.filter(F.col("match_probability") > threshold),
        [ID],
        ["match_probability"],
    )


def link_clients(
    clients: DataFrame, policies: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Link each client id to its master record, with the id, probability and evidence of any probabilistic match.

    An untrusted client links only to its most probable candidate, so two valid CPFs never end up in one cluster.
    The master record is the highest-precedence row across all ids in the cluster.
    """
    records = materialise(normalise_clients(clients))
    profiles = materialise(last_per_key(records, [ID], ROW_PRECEDENCE))
    aliases = materialise(build_client_aliases(records, profiles))
    known_links = materialise(
        build_shared_value_edges(profiles.filter("trusted"), ID, ["number"])
    )
    model, pairs = run_concurrently(
        clients.sparkSession,
        partial(learn_match_model, profiles, known_links),
        partial(candidate_pairs, aliases, policies),
    )
    matches = materialise(select_best_matches(pairs, aliases, model, threshold))

    edges = known_links.union(matches.select(ID, "matched_to"))
    master = F.max(F.struct(*ROW_PRECEDENCE, ID, "nome", "number")).alias("master")
    return equi_join(
        with_component_aggregates(profiles, ID, edges, master), matches, [ID], "left"
    ).select(
        ID,
        F.col("trusted").alias("has_valid_cpf"),
        F.col(f"master.{ID}").alias("master_id"),
        F.col("master.nome").alias("master_nome"),
        F.when(F.col("master.trusted"), F.col("master.number")).alias("master_cpf"),
        "matched_to",
        "match_probability",
        "evidence",
    )


def probabilistic_client_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a master record for each client id in ``data_dir``, including those with a missing or invalid CPF."""
    return link_clients(CLIENTS.read(spark, data_dir), POLICIES.read(spark, data_dir))
