"""Pack tokenized documents into fixed-length training sequences.

Spark computes a histogram of piece lengths, :mod:`uptally.llm.patterns` builds a packing plan from it,
and each piece is assigned to a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from uptally.llm.patterns import Pattern, plan_patterns
from uptally.llm.tasks import store
from uptally.llm.tokens import ID_BYTES, token_ids
from uptally.operators.running import sum_before

PIECES_PER_BUCKET = 256


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
    separator: int = 0,
    max_padding: float | None = 0.005,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each to a sequence of ``capacity`` tokens.

    ``separator`` is appended to each document's token ids, so null or empty text yields one token.
    Documents are split every ``capacity`` tokens, and further only if the padding ratio would exceed
    ``max_padding``; ``None`` disables further splitting.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` (contiguous from 0)
    and ``offset``. Every row is packed, including duplicates and rows with a null id. The result
    is independent of input partitioning. Other columns are dropped.
    """
    if capacity < 1 or not 0 <= (max_padding or 0) < 1:
        raise ValueError("capacity must be positive and max_padding a share below 1")
    ids = concat(token_ids("text", tokenizer_file), lit(_token_to_bytes(separator)))
    tokenized = docs.select("doc_id", ids.alias("ids"))
    tokenized = tokenized.withColumn(
        "doc_tokens", (F.length("ids") / ID_BYTES).cast("long")
    )
    start = col("start")
    doc_tokens = col("doc_tokens")
    pieces = tokenized.withColumn(
        "start", explode(sequence(lit(0), doc_tokens - 1, lit(capacity)))
    )
    length = least(doc_tokens - start, lit(capacity))
    pieces = store(
        pieces.withColumns({"length": length, "ids": _slice_token_ids(start, length)}),
        "pieces",
    )

    histogram = dict(pieces.groupBy("length").count().collect())
    slots, widths = _build_slot_rows(
        plan_patterns(histogram, capacity, max_padding), histogram
    )
    lengths = [
        (length, -(-count // PIECES_PER_BUCKET), widths[length])
        for length, count in histogram.items()
    ]
    # Safe to broadcast: both tables derive from the histogram, which has at most ``capacity`` entries.
    lengths = broadcast(
        _create_integer_df(docs.sparkSession, lengths, "length buckets width")
    )
    slots = broadcast(
        _create_integer_df(
            docs.sparkSession,
            slots,
            "length cell first packs skip take sequence offset",
        )
    )

    ranked = _with_rank(pieces.join(lengths, "length")).withColumn(
        "cell", expr("rank div width")
    )
    pack_idx = col("rank") - col("first")
    return (
        ranked.join(slots, ["length", "cell"])
        .filter((pack_idx >= 0) & (pack_idx < col("packs")))
        .select(
            "doc_id",
            (start + col("skip")).alias("start"),
            col("take").alias("length"),
            _slice_token_ids(col("skip"), col("take")).alias("ids"),
            "doc_tokens",
            (col("sequence") + pack_idx).alias("sequence_id"),
            "offset",
        )
    )


def assemble_sequences(
    pieces: DataFrame,
    capacity: int = 1024,
    padding: int = 0,
    pad_powers_of_two: bool = True,
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``capacity``, ``n_tokens`` and piece metadata.

    ``doc_ids``, ``starts`` and ``lengths`` describe the pieces in order, so a trainer can build its
    attention mask. Pieces that fill a whole sequence, as most pieces of a long document do, skip the shuffle.
    If ``pad_powers_of_two`` is false, sequences whose length is a power of two are not padded.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    full_pieces = pieces.filter(col("length") == capacity).select(
        "sequence_id", array(piece), "length"
    )
    grouped = pieces.filter(col("length") < capacity).groupBy("sequence_id")
    grouped = grouped.agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = lit(capacity)
    if not pad_powers_of_two:
        padded_length = when(
            bit_count("n_tokens") == 1, col("n_tokens").cast("int")
        ).otherwise(padded_length)
    return grouped.union(full_pieces).select(
        "sequence_id",
        rpad(
            concatenated_ids, ID_BYTES * padded_length, lit(_token_to_bytes(padding))
        ).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.start").alias("starts"),
        col("pieces.length").alias("lengths"),
    )


def _with_rank(pieces: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length. Frequent lengths are split into small buckets to avoid skew."""
    pieces = pieces.withColumn(
        "bucket", pmod(xxhash64("doc_id", "start", "doc_tokens"), col("buckets"))
    )
    offsets = sum_before(
        pieces.groupBy("length", "bucket").count(),
        ["length"],
        ["bucket"],
        "count",
        "before",
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    ranked = pieces.withColumn("rank", row_number().over(bucket_window) - 1).join(
        offsets, ["length", "bucket"]
    )
    return ranked.withColumn("rank", col("before") + col("rank"))


def _build_slot_rows(
    patterns: Sequence[Pattern], histogram: Mapping[int, int]
) -> tuple[list[tuple], dict[int, int]]:
    """Return one row per slot and rank bin (``cell``) it overlaps, and the bin width for each length.

    Each length has as many bins as slots, so the range join compares a piece with about two slots.
    """
    slot_counts = Counter(slot.length for pattern in patterns for slot in pattern.slots)
    widths = {
        length: -(-histogram[length] // count) for length, count in slot_counts.items()
    }
    rows, sequence_id = [], 0
    for _, slots, packs in patterns:
        offset = 0
        for length, rank, skip, take in slots:
            cells = range(
                rank // widths[length], (rank + packs - 1) // widths[length] + 1
            )
            rows += [
                (length, cell, rank, packs, skip, take, sequence_id, offset)
                for cell in cells
            ]
            offset += take
        sequence_id += packs
    return rows, widths


def _create_integer_df(
    spark: SparkSession, rows: list[tuple], column_names: str
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(column_names.split())
    }
    return spark.createDataFrame(pa.table(columns))


def _slice_token_ids(start: Column, length: Column) -> Column:
    return substr(
        "ids", (ID_BYTES * start + 1).cast("int"), (ID_BYTES * length).cast("int")
    )


def _token_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")
