"""String similarity join that finds the best match for each name without approximation.

Names are compared with their words sorted. The score is ``200 * LCS / (sum of their lengths)``, where LCS
is the length of their longest common subsequence: 100 for equal names, 0 if they share no characters.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    call_function,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    pmod,
    rank,
    sequence,
    split,
    struct,
    substr,
    transform,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from forkprint.functions.text import sort_words
from forkprint.operators.small_results import collect_if_small
from forkprint.runtime import materialize, repartition_for_compute

MAX_BROADCAST_CANDIDATES = 256

_ROUNDING_TOLERANCE = 1e-9
_LENGTH_BAND = 1.1
_POSITION_BANDS = 10
_TARGETS_PER_BLOCK = 1000


class _LcsScorer:
    """Scores a name against multiple candidates at once using Hyyrö's bit-parallel LCS algorithm.

    The candidates are packed into a single integer, one bit per character, with a padding bit after
    each candidate to absorb its carry.
    """

    def __init__(self, others: Sequence[str]):
        self.places: dict[str, int] = defaultdict(int)
        self.spans: list[tuple[int, int]] = []
        start = 0
        for other in others:
            for offset, char in enumerate(other, start):
                self.places[char] |= 1 << offset
            self.spans.append((((1 << len(other)) - 1) << start, len(other)))
            start += len(other) + 1
        self.all_places = sum(mask for mask, _ in self.spans)

    def scores(self, name: str) -> list[float]:
        unmatched = self.all_places
        for char in name:
            matches = unmatched & self.places.get(char, 0)
            unmatched = (
                (unmatched + matches) | (unmatched - matches)
            ) & self.all_places
        return [
            200 * (length - (unmatched & mask).bit_count()) / (length + len(name))
            for mask, length in self.spans
        ]


@arrow_udf(DoubleType())
def _pair_scores(names: pa.Array, others: pa.Array) -> pa.Array:
    """Score each pair of names, batching consecutive pairs with the same value in ``names``."""
    scores = []
    for name, pairs in groupby(
        zip(names.to_pylist(), others.to_pylist()), itemgetter(0)
    ):
        for batch in batched(
            (other or "" for _, other in pairs), MAX_BROADCAST_CANDIDATES
        ):
            scores += _LcsScorer(batch).scores(name) if name else [None] * len(batch)
    return pa.array(scores, "double")


def best_match(
    df: DataFrame,
    name_col: str,
    candidates: DataFrame,
    candidate_name: str,
    candidate_id: str,
    min_score: float,
    max_shipped_candidates: int = MAX_BROADCAST_CANDIDATES,
) -> DataFrame:
    """Add the ``candidate_id`` and ``score`` of each row's most similar candidate, null below ``min_score``.

    Ties are broken by the lowest id. A small candidate list is sent in the UDF closure to avoid a shuffle.
    A large one is searched through an inverted index that finds every pair scoring at least ``min_score``.
    """
    if not 0 < min_score <= 100:
        raise ValueError(f"min_score must be above 0 and at most 100, not {min_score}")
    keyed = df.withColumn("_key", sort_words(name_col))
    targets = candidates.select(
        candidate_id, sort_words(candidate_name).alias("_key")
    ).filter(col("_key") != "")
    target_rows = collect_if_small(targets, max_shipped_candidates)
    if target_rows:
        match_type = (
            StructType()
            .add(candidate_id, targets.schema[candidate_id].dataType)
            .add("score", "double")
        )
        matched = keyed.withColumn(
            "_match", _make_matcher(sorted(target_rows), min_score, match_type)("_key")
        )
    else:
        keyed = materialize(keyed)
        keys = keyed.select("_key").filter(col("_key") != "").distinct()
        matched = keyed.join(
            _search_index(keys, targets, candidate_id, min_score), "_key", "left"
        )
    return matched.select(*df.columns, f"_match.{candidate_id}", "_match.score")


def _make_matcher(targets: Sequence[tuple], min_score: float, match_type: StructType):
    """Build a UDF that finds each name's best match in ``targets``, given as ``(id, key)`` pairs sorted by id."""
    ids, keys = zip(*targets)
    scorer = _LcsScorer(keys)

    @arrow_udf(match_type)
    def find_best_matches(names: pa.Array) -> pa.Array:
        best_ids, best_scores = [], []
        for name in names.to_pylist():
            scores = scorer.scores(name or "")
            score = max(scores)
            best_ids.append(ids[scores.index(score)] if score >= min_score else None)
            best_scores.append(score if score >= min_score else None)
        return pa.StructArray.from_arrays(
            [pa.array(best_ids), pa.array(best_scores, "double")], match_type.names
        )

    return find_best_matches


def _search_index(
    keys: DataFrame, targets: DataFrame, candidate_id: str, min_score: float
) -> DataFrame:
    """Return each key's best target as ``_match``, omitting keys with no match.

    A candidate pair is scored only if it passes two cheap lower bounds on its indel distance: one from
    the n-gram's position in each name, the other from the names' character parity masks.
    """
    ratio = min_score / 100
    names = (
        targets.groupBy("_key")
        .agg(F.min(candidate_id).alias("_id"))
        .unionByName(keys, allowMissingColumns=True)
    )
    max_edits = (1 - ratio) * expr("a.length + b.length") + _ROUNDING_TOLERANCE
    position_bound = expr(
        "abs(a.start - b.start) + abs((a.length - a.start) - (b.length - b.start))"
    )
    parity_bound = expr("bit_count(a.letters ^ b.letters)")
    pairs = (
        _join_on_ngrams(materialize(_select_rarest_ngrams(names, ratio)), ratio)
        .filter(greatest(position_bound, parity_bound) <= max_edits)
        .select("a._key", col("b._key").alias("_target"), "b._id")
    )
    match = struct(
        (-col("score")).alias("_order"), col("_id").alias(candidate_id), "score"
    )
    return (
        repartition_for_compute(pairs, ["_key"])
        .distinct()
        .sortWithinPartitions("_key")
        .withColumn("score", _pair_scores("_key", "_target"))
        .groupBy("_key")
        .agg(F.min(match).alias("_match"))
        .filter(col("_match.score") >= min_score)
    )


def _join_on_ngrams(ngrams: DataFrame, ratio: float) -> DataFrame:
    """Join probe n-grams (``a``) to equal target n-grams (``b``) with a compatible name length and position.

    Length and position are bucketed into bands and included in the join key. Skewed keys are salted by
    hashing their targets into blocks, which limits each task to one block of candidate pairs per n-gram.
    """
    length, start = col("length"), col("start")

    def position_band(name_length: Column, position: Column) -> Column:
        return floor(
            least(greatest(position, lit(1)), name_length + 1)
            * _POSITION_BANDS
            / (name_length + 1)
        )

    def bucket_key(name_length: Column, band: Column) -> Column:
        return xxhash64("gram", floor(log(_LENGTH_BAND, name_length)), band)

    def candidate_buckets(b_len: Column) -> Column:
        """Return the bucket keys to probe for targets of length ``b_len``.

        An n-gram shifts left by at most the allowed deletions, and right by at most the allowed insertions.
        """
        min_lcs = least(
            ceil(ratio * (length + b_len) / 2 - _ROUNDING_TOLERANCE), length, b_len
        )
        bands = sequence(
            position_band(b_len, start - length + min_lcs),
            position_band(b_len, start + b_len - min_lcs),
        )
        return transform(bands, lambda band: bucket_key(b_len, band))

    max_scale = (2 - ratio) / ratio
    lengths = sequence(
        ceil(length / max_scale - _ROUNDING_TOLERANCE),
        floor(length * max_scale + _ROUNDING_TOLERANCE),
    )
    buckets = array_distinct(flatten(transform(lengths, candidate_buckets)))
    probes = ngrams.filter(isnull("_id")).withColumn("address", explode(buckets))
    index = ngrams.filter(isnotnull("_id")).withColumn(
        "address", bucket_key(length, position_band(length, start))
    )
    sizes = materialize(
        index.groupBy("address").agg(
            ceil(count("*") / _TARGETS_PER_BLOCK).alias("n_blocks")
        )
    )
    probes = probes.join(sizes, "address").withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    index = index.join(sizes, "address").withColumn(
        "block", pmod(xxhash64("_id"), "n_blocks")
    )
    join_keys = ["address", "block"]
    return (
        repartition_for_compute(probes, join_keys)
        .alias("a")
        .join(repartition_for_compute(index, join_keys).alias("b"), join_keys)
    )


def _char_parity_mask(name_col: str) -> Column:
    """Build a 64-bit mask in which each character flips one bit, so an insertion or deletion changes exactly one."""
    return aggregate(
        split(name_col, ""),
        lit(0).cast("long"),
        lambda mask, char: mask.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), F.ascii(char))
        ),
    )


def _select_rarest_ngrams(names: DataFrame, ratio: float) -> DataFrame:
    """Keep enough of each name's rarest n-grams that any two names with similarity of at least ``ratio`` share one.

    Any match for a name of length n has at least ``s = n * ratio / (2 - ratio)`` characters, and at least
    that many in common with it. Each insertion or deletion breaks at most one bigram of the common
    subsequence, so the two also share ``(1.5 * ratio - 1) * (n + s) + 1`` bigrams when padded with a space
    at both ends. Bigrams are more selective, so they replace unigrams whenever that bound is non-trivial.
    Names with ``o`` common n-grams still share one after each drops its ``o - 1`` most frequent ones
    (the prefix filter of Chaudhuri, Ganti and Kaushik).
    """
    length = col("length")
    min_match_length = length * (ratio / (2 - ratio))
    if ratio > 2 / 3:
        text = concat(lit(" "), "_key", lit(" "))
        ngram_size = 2
        ngram_count = length + 1
        min_overlap = (1.5 * ratio - 1) * (length + min_match_length) + 1
    else:
        text = col("_key")
        ngram_size = 1
        ngram_count = length
        min_overlap = min_match_length
    ngrams = (
        names.withColumns(
            {"length": F.length("_key"), "letters": _char_parity_mask("_key")}
        )
        .withColumn("start", explode(sequence(lit(1), ngram_count)))
        .withColumn("gram", substr(text, col("start"), lit(ngram_size)))
    )
    frequencies = ngrams.groupBy("gram").agg(count("_id").alias("frequency"))
    return (
        ngrams.join(frequencies, "gram", "left")
        .withColumn(
            "rarity",
            rank().over(Window.partitionBy("_key", "_id").orderBy("frequency", "gram")),
        )
        .filter(
            col("rarity") <= ngram_count - ceil(min_overlap - _ROUNDING_TOLERANCE) + 1
        )
        .drop("frequency", "rarity")
    )
