"""Detect benchmark passages in documents with a prefix-filtered set join in pure Spark SQL.

Each window of a benchmark item is represented as a set of word shingles with their offsets. Text
that contains ``needed`` of those ``n`` shingles must contain one of any ``n - needed + 1``, so only
that many, the rarest, are joined with the corpus (Chaudhuri, Ganti and Kaushik, "A primitive
operator for similarity joins in data cleaning", 2006).
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.llm.corpus import filter_documents, document_key
from reelindex.operators.skew import skew_join
from reelindex.workspace import stored

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())

# The Bloom filter has at most this many rows of two longs, regardless of benchmark size.
_FILTER_SLOTS = 1 << 21
_SLOT = f"pmod(shiftright(hash, 18), {_FILTER_SLOTS}) AS slot"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def _words() -> Column:
    """Tokenize ``text`` into ``words``, using a generator so later steps do not recompute it."""
    normalized = F.translate(
        F.coalesce("text", F.lit("")),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.explode(F.array(F.array_remove(F.split(normalized, " "), ""))).alias(
        "words"
    )


def _shingle_hash(start: str, width: str, max_width: int) -> str:
    """Build SQL that hashes ``width`` words from ``start``; xxhash64 skips the null padding."""
    word_exprs = (
        f"if({i} < {width}, get(words, {start} + {i}), NULL)" for i in range(max_width)
    )
    return f"xxhash64({', '.join(word_exprs)}) AS hash"


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return ``(words, item_ids, width)`` per distinct window; ``width`` is its shingle size."""
    starts_expr = (
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start"
    )
    return (
        benchmark.select("item_id", _words())
        .filter("size(words) > 0")
        .selectExpr("item_id", "words", starts_expr)
        .groupBy(F.expr(f"slice(words, start, {window_words}) AS words"))
        .agg(F.expr("sort_array(collect_set(item_id)) AS item_ids"))
        .selectExpr("*", f"least(size(words), {shingle_words}) AS width")
    )


def _build_postings(
    docs: DataFrame, shingles: DataFrame, window_words: int
) -> DataFrame:
    """Return the document positions that pass a Bloom filter of ``shingles``, with context words.

    This is the only pass over the texts. Each input row also yields one ``is_head`` row.
    """
    widths = sorted(shingles.agg(F.collect_set("width")).first()[0]) or [1]
    bloom_filter = shingles.groupBy(F.expr(_SLOT)).agg(
        F.expr(f"bit_or({_BITS}) AS bits")
    )
    lead_expr = f"least(position, {window_words} - width)"
    return (
        docs.select(document_key(), _words())
        .withColumn("width", F.explode(F.lit(widths)))
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - width, 0))) AS position"
        )
        .selectExpr("*", _shingle_hash("position", "width", widths[-1]))
        .selectExpr("*", _SLOT, f"position = 0 AND width = {widths[0]} AS is_head")
        .join(F.broadcast(bloom_filter), "slot", "left")
        .filter(f"is_head OR (({_BITS}) & ~bits) = 0")
        .selectExpr(
            "doc",
            "is_head",
            "size(words) AS n_words",
            "position",
            "hash",
            f"{lead_expr} AS lead",
            f"slice(words, position - {lead_expr} + 1, {lead_expr} + {window_words}) AS context",
        )
    )


def _select_prefix_shingles(
    shingles: DataFrame, postings: DataFrame, min_containment: float
) -> DataFrame:
    """Select just enough of each window's shingles, rarest in the corpus first, to miss no match."""
    frequencies = postings.groupBy("hash").agg(F.expr("count(*) AS frequency"))
    return (
        skew_join(shingles, frequencies, "hash", "left")
        .selectExpr(
            "*",
            f"ceil({min_containment} * (size(words) - width + 1)) AS needed",
            "row_number() OVER (PARTITION BY words ORDER BY frequency NULLS FIRST, offset) AS rank",
        )
        .filter("frequency > 0 AND rank <= (size(words) - width + 1) - needed + 1")
        .drop("frequency", "rank")
    )


def _verify_candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``(doc, start, length, item_ids)`` for candidates with enough matching shingles."""
    overlap_expr = """size(filter(
        sequence(1, size(words) - width + 1),
        at -> slice(words, at, width) = slice(context, lead - offset + at, width)))"""
    return (
        skew_join(postings, prefixes, "hash")
        .selectExpr("*", "position - offset AS start", "size(words) AS length")
        .filter("length <= n_words")
        .filter(
            f"if(start BETWEEN 0 AND n_words - length, {overlap_expr} >= needed, false)"
        )
        .select("doc", "start", "length", "item_ids")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find benchmark matches, returning ``(doc, n_words, hit_words, item_ids)`` per input row.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or all of a shorter item. It matches a document
    span of the same length that contains at least ``min_containment`` of its shingles at the same
    offsets; 1 requires an exact match. ``hit_words`` holds the zero-based positions of the words
    covered by any match. Both arrays are sorted.

    A null or empty text has no words, and an item without words matches nothing. Texts are never
    truncated. Duplicate rows each get the same result, a null ``doc_id`` is kept, and an item with
    a null ``item_id`` contributes to ``hit_words`` but not ``item_ids``. Other columns are ignored.
    An empty benchmark produces no matches, and empty ``docs`` produces no rows.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    shingles = (
        stored(_build_benchmark_windows(benchmark, window_words, shingle_words))
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS offset")
        .selectExpr("*", _shingle_hash("offset", "width", shingle_words))
    )
    postings = stored(_build_postings(docs, shingles, window_words))
    hits = (
        _verify_candidates(
            postings, _select_prefix_shingles(shingles, postings, min_containment)
        )
        .groupBy("doc")
        .agg(
            F.expr("collect_set(struct(start, length)) AS spans"),
            F.expr("collect_set(item_ids) AS items"),
        )
    )
    sorted_union = "coalesce(sort_array(array_distinct(flatten({}))), array())".format
    positions_expr = (
        "transform(spans, span -> sequence(span.start, span.start + span.length - 1))"
    )
    return skew_join(postings.filter("is_head"), hits, "doc", "left").selectExpr(
        "doc",
        "bigint(n_words) AS n_words",
        f"{sorted_union(positions_expr)} AS hit_words",
        f"{sorted_union('items')} AS item_ids",
    )


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` in which `find_contamination` found a match; keep all columns."""
    return filter_documents(
        docs, contamination.filter("size(hit_words) > 0"), keep_listed=False
    )
