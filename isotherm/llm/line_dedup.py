"""Corpus-wide removal of lines that are near duplicates of an earlier line, using only built-in functions.

Each line is treated as a set of words in an exact set-similarity join with prefix filtering. With tokens
sorted rarest first, two similar sets must share a prefix token, so lines are joined on those alone.
Length, position and bitmap filters then prune the candidate pairs before their words are compared.

Duplicate clusters are never expanded into all their pairs. Identical sets are merged by an aggregation.
Each set is then compared with the earliest few that share an anchor (a blocking key), which resolves
nearly all members of a large near-duplicate cluster. Only unresolved sets probe the full join.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from isotherm.functions.columns import (
    any_of,
    with_pushdown_barrier,
    sum_columns,
    bind_once,
)
from isotherm.llm.expressions import constant_array, document_key, has_word
from isotherm.operators.skew import salted_join
from isotherm.workspace import checkpoint, session_setting

# Words are counted in hash buckets. Any fixed token order keeps the join exact, so collisions
# between rare words are harmless.
_BUCKET_BITS = 20
_COUNT_BUCKETS = 1 << _BUCKET_BITS
# A token is a word's hash, with its top bits replaced by the logarithm of the word's count.
_FREQUENCY_BITS = 7
_BITMAPS = ("low_bits", "high_bits")
_ANCHORS = 2
_EARLIEST_PER_ANCHOR = 32
# Minimum lines per anchor. Smaller groups produce few enough pairs to leave to the full join.
_CROWD = 4
# The bitmap that marks documents whose text is needed has at most 2 ** _SLOT_BITS 64-bit slots.
_SLOT_BITS = 18
_PLACE = ("line_id", "document", "line_no")
_RELEASE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SUBQUERIES_IN_LAMBDAS = (
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
)


def deduplicate_lines(
    docs: DataFrame, min_similarity: float = 0.8, passes: int = 2
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and zero-based ``removed_lines``.

    A line is removed if its words, without normalization, have a Jaccard similarity of at least
    ``min_similarity`` with any earlier line, even one that is itself removed. Lines are ordered by
    ``doc_id`` (nulls first, ties broken by text hash) and then by position. Lines without words are
    kept, and null and empty texts are unchanged. Returns one row per input row; rows with the same
    id and text are treated as one document and get the same result. Other columns are ignored.

    The join runs in ``passes`` sequential passes. More passes reduce peak scratch space.
    """
    return _apply_line_dedup(
        docs, min_similarity, passes, carried=struct("doc_id", "text")
    ).select("row.doc_id", "outcome.*")


def drop_duplicate_lines(
    docs: DataFrame, min_similarity: float = 0.8, passes: int = 2
) -> DataFrame:
    """Replace ``text`` with the result of ``deduplicate_lines``, preserving all other columns.

    A document that loses all its words is dropped.
    """
    is_unchanged = F.size("outcome.removed_lines") == 0
    return (
        _apply_line_dedup(docs, min_similarity, passes, carried=struct("*"))
        .filter(is_unchanged | has_word(col("outcome.text")))
        .select(col("row").withField("text", col("outcome.text")).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _JaccardThreshold:
    """Bounds and filters derived from a minimum Jaccard similarity, using only integer arithmetic."""

    similarity: Fraction

    def probing_length(self, size: Column) -> Column:
        """Return the length of the rarest-first prefix that must share a token with any similar set."""
        return self._prefix_length(size, self.similarity)

    def indexing_length(self, size: Column) -> Column:
        """Return the prefix length needed when the similar set is at least as large."""
        return self._prefix_length(size, 2 * self.similarity / (1 + self.similarity))

    def reached_by(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes meet the threshold if they share ``overlap`` tokens."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size.cast("long") + other_size) * numerator
        )

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the position filter bound: the maximum size of a similar set sharing no token before ``position``."""
        numerator, denominator = self.similarity.as_integer_ratio()
        remaining = (size - position).cast("long")
        return (
            call_function("div", remaining * (numerator + denominator), lit(numerator))
            - size
        )

    def within_reach(self, candidate: Column, other: Column) -> Column:
        """Apply the length and bitmap filters. Each differing bit implies a token that is in only one set."""
        sizes = candidate["size"], other["size"]
        hamming_distance = sum_columns(
            bit_count(candidate[name].bitwiseXOR(other[name])) for name in _BITMAPS
        )
        max_overlap = shiftright(sum_columns(sizes) - hamming_distance, 1)
        # Evaluate the bitmap filter first because it rejects nearly every pair.
        return self.reached_by(max_overlap, *sizes) & self.reached_by(
            least(*sizes), *sizes
        )

    def similar(self, word_set: Column, other_word_set: Column) -> Column:
        """Check the exact Jaccard similarity of two arrays of distinct words against the threshold."""
        overlap = F.size(word_set) - F.size(array_except(word_set, other_word_set))
        return self.reached_by(overlap, F.size(word_set), F.size(other_word_set))

    @staticmethod
    def _prefix_length(size: Column, overlap_ratio: Fraction) -> Column:
        scaled_difference = size.cast("long") * (
            overlap_ratio.denominator - overlap_ratio.numerator
        )
        return (
            call_function(
                "div", scaled_difference, lit(overlap_ratio.denominator)
            ).cast("int")
            + 1
        )


def _apply_line_dedup(
    docs: DataFrame, min_similarity: float, passes: int, carried: Column
) -> DataFrame:
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    texts = docs.select(document_key().alias("document"), "text")
    with (
        session_setting(docs.sparkSession, _RELEASE_SHUFFLE_FILES, "true"),
        # Checkpoints hold mostly hashes, for which Parquet would build a dictionary only to discard it.
        session_setting(docs.sparkSession, "parquet.enable.dictionary", "false"),
    ):
        retained_lines = checkpoint(
            _find_retained_lines(
                texts,
                _JaccardThreshold(Fraction(min_similarity).limit_denominator()),
                passes,
            )
        )
    joined = docs.select(document_key().alias("document"), carried.alias("row")).join(
        retained_lines, "document", "left"
    )
    result = bind_once(
        split("row.text", "\n"),
        lambda lines: _build_dedup_result(lines, coalesce("kept", array())),
    )
    return joined.select("row", with_pushdown_barrier(result).alias("outcome"))


def _build_dedup_result(lines: Column, kept: Column) -> Column:
    line_numbers = coalesce(transform(lines, lambda _, line_no: line_no), array())

    def build_result(removed_lines: Column) -> Column:
        retained_text = array_join(
            transform(
                array_except(line_numbers, removed_lines),
                lambda line_no: lines[line_no],
            ),
            "\n",
        )
        return struct(
            when(lines.isNotNull(), retained_text).alias("text"),
            F.size(line_numbers).alias("n_lines"),
            removed_lines.alias("removed_lines"),
        )

    return bind_once(
        F.filter(
            array_except(line_numbers, kept), lambda line_no: has_word(lines[line_no])
        ),
        build_result,
    )


def _find_retained_lines(
    texts: DataFrame, threshold: _JaccardThreshold, passes: int
) -> DataFrame:
    """Return each ``document`` with the line numbers of its retained non-blank lines in ``kept``."""
    # Spark disallows subqueries in lambdas to guard against correlated ones; the frequency table is uncorrelated.
    with session_setting(texts.sparkSession, _SUBQUERIES_IN_LAMBDAS, "true"):
        sets = checkpoint(_distinct_word_sets(texts, threshold))
    anchor_matches = checkpoint(_find_anchor_matches(sets, texts, threshold))
    flagged_sets = sets.join(
        anchor_matches.select("line_id", lit(True).alias("settled")), "line_id", "left"
    )
    candidates = [
        checkpoint(_find_candidate_pairs(flagged_sets, threshold, pass_index, passes))
        for pass_index in range(passes)
    ]
    duplicates = anchor_matches.union(
        _verified(
            reduce(DataFrame.union, candidates).distinct(), sets, texts, threshold
        )
    )
    line_numbers = sets.select("document", "line_no").unionByName(
        duplicates.select("document", col("line_no").alias("matched_no")),
        allowMissingColumns=True,
    )
    return _aggregate_by_document(
        line_numbers,
        array_except(collect_list("line_no"), collect_list("matched_no")).alias("kept"),
    )


def _aggregate_by_document(df: DataFrame, agg_expr: Column) -> DataFrame:
    # Spark sorts much faster with a leading integer key than with a struct alone.
    return df.groupBy("document.text_hash", "document").agg(agg_expr).drop("text_hash")


def _build_frequency_masks(texts: DataFrame) -> Column:
    """Build a fixed-size array, sent to every task, of per-bucket XOR masks that turn a hash into a token."""
    spark = texts.sparkSession
    line = col("line")
    bucket = col("bucket")
    # The counts only affect join performance, so rarer whitespace characters are not worth handling.
    normalized_line = when(
        _contains_any(line, "\t"), replace(line, lit("\t"), lit(" "))
    ).otherwise(line)
    # Each task builds and shuffles a table of all buckets, so fit it in Spark's fast hash map and use large partitions.
    with (
        session_setting(
            spark,
            "spark.sql.codegen.aggregate.fastHashMap.capacityBit",
            str(_BUCKET_BITS),
        ),
        # The columnar hash map is less than half the size, which reduces cache misses.
        session_setting(
            spark, "spark.sql.codegen.aggregate.map.vectorized.enable", "true"
        ),
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "128m"),
    ):
        counts = checkpoint(
            texts.select(explode_outer(split("text", "\n")).alias("line"))
            .select(explode_outer(split(normalized_line, " ")).alias("word"))
            .groupBy(_bucket(xxhash64("word")).cast("int").alias("bucket"))
            .agg(least(ceil(1.5 * log2(count("*"))), lit(63)).alias("frequency"))
        )
    all_buckets = (
        spark.range(_COUNT_BUCKETS)
        .toDF("bucket")
        .join(counts, "bucket", "left")
        .fillna(0)
    )
    xor_mask = shiftright(bucket, _BUCKET_BITS - _FREQUENCY_BITS).bitwiseXOR(
        col("frequency")
    )
    # Pack the bucket and its mask into one integer, which sorts much faster than a struct.
    entries = sort_array(
        collect_list((shiftleft(bucket, _FREQUENCY_BITS) + xor_mask).cast("int"))
    )
    return all_buckets.agg(
        transform(entries, lambda entry: (entry % 2**_FREQUENCY_BITS).cast("byte"))
    ).scalar()


def _bucket(word_hash: Column) -> Column:
    return shiftrightunsigned(word_hash, 64 - _BUCKET_BITS)


def _distinct_word_sets(texts: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Return the first line per distinct word set, with the columns the filters need. ``line_id`` follows line order.

    Sets are identified by a 96-bit hash.
    """
    masks = _build_frequency_masks(texts)
    # Inside a lambda, a table lookup is faster than computing the shift.
    shifted_masks = array(
        *[
            expr(f"shiftleft({mask}L, {64 - _FREQUENCY_BITS})")
            for mask in range(2**_FREQUENCY_BITS)
        ]
    )

    def to_token(word_hash: Column) -> Column:
        # Spark sorts an array much faster if its elements are non-nullable.
        return coalesce(shifted_masks[masks[_bucket(word_hash)]], lit(0)).bitwiseXOR(
            word_hash
        )

    # Use as few higher-order functions as possible, because Spark has no codegen for them.
    hashes = transform(split("line", " "), lambda word: xxhash64(word))
    token_set = array_remove(
        array_distinct(transform(hashes, to_token)), to_token(xxhash64(lit("")))
    )
    tokens = col("tokens")
    prefix_length = threshold.probing_length(F.size(tokens))
    # Anchors start at the end of the prefix, past the rare tokens that distinguish a line from its near duplicates.
    anchors = [
        xxhash64(
            get(tokens, prefix_length + 2 * n - 1), get(tokens, prefix_length + 2 * n)
        )
        for n in range(_ANCHORS)
    ]
    line = struct(
        "document",
        "line_no",
        F.size(tokens).alias("size"),
        *[
            _token_bitmap(tokens, half).alias(name)
            for half, name in enumerate(_BITMAPS)
        ],
        transform(
            F.slice(tokens, 1, prefix_length),
            lambda token: token.bitwiseAND(2**31 - 1).cast("int"),
        ).alias("prefix"),
        array(*anchors).alias("anchors"),
    )
    return (
        texts.select(
            "document",
            posexplode_outer(split(_normalize_whitespace(col("text")), "\n")).alias(
                "line_no", "line"
            ),
        )
        .withColumn("tokens", sort_array(token_set))
        .select(
            xxhash64(tokens).alias("set_hash"),
            F.hash(tokens).alias("set_check"),
            line.alias("line"),
        )
        .groupBy("set_hash", "set_check")
        .agg(F.min("line").alias("first"))
        .select("first.*")
        .filter(col("size") > 0)
        .orderBy("document.doc_id", "document.text_hash", "line_no")
        .withColumn("line_id", monotonically_increasing_id())
    )


def _normalize_whitespace(text: Column) -> Column:
    """Replace every ASCII whitespace character except the line feed with a space."""
    return when(
        _contains_any(text, "\t\r\v\f"), regexp_replace(text, r"[\t\x0B-\r]", " ")
    ).otherwise(text)


def _contains_any(text: Column, characters: str) -> Column:
    # Spark searches binary values much faster than strings.
    return any_of(
        contains(text.cast("binary"), lit(character.encode()))
        for character in characters
    )


def _token_bitmap(tokens: Column, half: int) -> Column:
    """Build one half of a 128-bit bitmap in which each token toggles one bit."""
    bit_masks = [*(1 << position for position in range(63)), -(1 << 63)]
    xor_masks = constant_array(
        [0] * 64 + bit_masks if half else bit_masks + [0] * 64, "long"
    )
    return aggregate(
        tokens,
        lit(0).cast("long"),
        lambda acc, token: acc.bitwiseXOR(xor_masks[token.bitwiseAND(127)]),
    )


def _find_anchor_matches(
    sets: DataFrame, texts: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the locations of lines that match one of the earliest lines with the same anchor."""
    anchored = sets.select(
        explode("anchors").alias("anchor"), *_PLACE, "size", *_BITMAPS
    )
    frequent_anchors = (
        anchored.groupBy("anchor").count().filter(col("count") >= _CROWD).drop("count")
    )
    candidates = anchored.join(checkpoint(frequent_anchors), "anchor", "left_semi")
    members = checkpoint(_with_line_text(candidates, texts)).select(
        "anchor",
        *_PLACE,
        struct("line_id", "size", *_BITMAPS, _word_set("line").alias("words")).alias(
            "member"
        ),
    )
    earliest = (
        members.withColumn(
            "rank", row_number().over(Window.partitionBy("anchor").orderBy("line_id"))
        )
        .filter(col("rank") <= _EARLIEST_PER_ANCHOR)
        .groupBy("anchor")
        .agg(collect_list("member").alias("earliest"))
    )

    def is_duplicate_of(other: Column) -> Column:
        member = col("member")
        is_candidate = (other["line_id"] < member["line_id"]) & threshold.within_reach(
            member, other
        )
        return is_candidate & threshold.similar(member["words"], other["words"])

    joined = salted_join(members, earliest, ["anchor"], ["line_id"])
    return joined.filter(exists("earliest", is_duplicate_of)).select(*_PLACE).distinct()


def _find_candidate_pairs(
    sets: DataFrame, threshold: _JaccardThreshold, pass_index: int, parts: int
) -> DataFrame:
    """Return ``line_id`` and ``earlier_id`` of the pairs that pass all filters, for one partition of the tokens.

    When both lines are unresolved, the larger probes the other's shorter indexed prefix. A line already
    resolved by an anchor match never probes, so its full prefix is indexed.
    """
    is_unresolved = col("settled").isNull()
    tokens = posexplode("prefix").alias("position", "token")
    postings = (
        sets.select(
            "line_id", "size", *_BITMAPS, is_unresolved.alias("is_open"), tokens
        )
        .filter(col("token") % parts == pass_index)
        .withColumn(
            "largest_partner", threshold.largest_partner(col("size"), col("position"))
        )
    )
    probes = postings.filter("is_open").drop("is_open")
    index = postings.filter(
        ~col("is_open") | (col("position") < threshold.indexing_length(col("size")))
    )

    probe_row = struct("probe.*")
    index_row = struct("index.*")
    should_compare = (index_row["line_id"] < probe_row["line_id"]) | (
        index_row["is_open"] & (index_row["size"] < probe_row["size"])
    )
    # If this is the pair's rarest shared token, only tokens from this position onward can overlap.
    position_filter = (probe_row["size"] <= index_row["largest_partner"]) & (
        index_row["size"] <= probe_row["largest_partner"]
    )
    line_ids = probe_row["line_id"], index_row["line_id"]
    return (
        probes.alias("probe")
        .join(
            index.alias("index").hint("merge"), col("probe.token") == col("index.token")
        )
        .filter(threshold.within_reach(probe_row, index_row) & position_filter)
        .filter(should_compare)
        .select(
            greatest(*line_ids).alias("line_id"), least(*line_ids).alias("earlier_id")
        )
        .distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, texts: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Verify candidate pairs by exact similarity and return the location of the later line in each match."""
    candidate_ids = pairs.select(
        explode(array("line_id", "earlier_id")).alias("line_id")
    ).distinct()
    lines = checkpoint(
        _with_line_text(sets.select(*_PLACE).join(candidate_ids, "line_id"), texts)
    )
    earlier_lines = lines.select("line_id", "line").toDF("earlier_id", "earlier_line")
    with_later_line = salted_join(pairs, lines, ["line_id"], ["earlier_id"])
    with_both_lines = salted_join(
        with_later_line, earlier_lines, ["earlier_id"], ["line_id"]
    )
    word_sets = with_both_lines.select(
        *_PLACE,
        _word_set("line").alias("own"),
        _word_set("earlier_line").alias("other"),
    )
    compared_pairs = word_sets.withColumn(
        "similar", with_pushdown_barrier(threshold.similar(col("own"), col("other")))
    )
    return checkpoint(compared_pairs.filter("similar").select(*_PLACE).distinct())


def _with_line_text(line_refs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``line`` text for each ``document`` and ``line_no``. It is fetched on demand, as few lines need it."""
    collected_refs = collect_list(struct(*line_refs.drop("document").columns))
    by_document = checkpoint(
        _aggregate_by_document(line_refs, collected_refs.alias("wanted"))
    )

    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", lines[ref["line_no"]])
        )

    exploded_lines = inline_outer(bind_once(split("text", "\n"), attach_text))
    return (
        _prefilter_by_bitmap(texts, by_document)
        .join(by_document, "document")
        .select("document", exploded_lines)
        .distinct()
    )


def _prefilter_by_bitmap(texts: DataFrame, required_docs: DataFrame) -> DataFrame:
    """Prefilter ``texts`` to ``required_docs`` with a broadcast bitmap, avoiding a shuffle but allowing false positives.

    The bitmap's size is bounded, so false positives increase once many millions of documents are required.
    """
    text_hash = col("document.text_hash")
    slot = shiftrightunsigned(text_hash, 64 - _SLOT_BITS)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), text_hash.bitwiseAND(63).cast("int")
    )
    bitmap = required_docs.groupBy(slot.alias("slot")).agg(bit_or(bit).alias("bits"))
    return texts.join(
        broadcast(bitmap),
        (slot == col("slot")) & (bit.bitwiseAND(col("bits")) != 0),
        "left_semi",
    )


def _word_set(line_col: str) -> Column:
    return array_except(
        split(_normalize_whitespace(col(line_col)), " "), array(lit(""))
    )
