"""Mix sources according to target weights, using only built-in DataFrame functions.

Each source's documents are concatenated in a seeded order and split into blocks with a fixed word count. The source's
target is converted to an exact block quota. Quotas are then split down a binary tree over the output shards, with one
multivariate hypergeometric draw per node, so each shard has the source distribution a global shuffle would give it.
Each shard takes a disjoint range of every source's permuted blocks and shuffles them locally. Only ids and sizes are
shuffled until :meth:`MixPlan.shards` joins the text back in.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from imagetune import session
from imagetune.llm.hypergeometric import multivariate_hypergeometric
from imagetune.operators import ordered
from imagetune.sources import storage

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_DOCUMENTS_PER_BUCKET = 100_000
# Primes larger than any block count, so multiplying by one modulo the block count is a permutation.
_STRIDES = (
    2**61 - 1,
    2**60 - 93,
    2**59 - 55,
    2**58 - 27,
    2**57 - 13,
    2**56 - 5,
    2**55 - 55,
    2**54 - 33,
)


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``pieces`` has one row per document segment that falls in a sampled block."""

    texts: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target``, words sampled (``taken``) and ``source``."""
        sampled_words = self.pieces.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self.documents.join(sampled_words, "document", "left").fillna(
            {"taken": 0}
        )
        return usage_df.select(
            "document.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def shards(self) -> DataFrame:
        """Return the sampled pieces with their ``text``, with each shard in one partition and in reading order.

        Rows are sorted by ``position``, the block's index in its ``shard``, then by ``offset``, the piece's word offset
        in the block. ``epoch`` is the pass number over the source, and ``first_word`` is the piece's word offset in its
        document. The text of a document contained entirely in one block is preserved exactly.
        """
        piece_list = collect_list(struct("*").dropFields("document")).alias("pieces")
        pieces_by_document = self.pieces.groupBy("document").agg(piece_list)
        words = regexp_extract_all(
            "text",
            lit(
                f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++[{_WHITESPACE_CHARS}]*+"
            ),
            0,
        )
        needs_split = exists("pieces", lambda piece: ~piece["whole"])
        joined = self.texts.dropDuplicates(["document"]).join(
            pieces_by_document, "document"
        )
        tokenized = joined.withColumn("words", when(needs_split, words))

        def with_text(piece: Column) -> Column:
            piece_text = array_join(
                F.slice("words", piece["first_word"] + 1, piece["n_words"]), ""
            )
            return piece.withField(
                "text", when(col("words").isNull(), col("text")).otherwise(piece_text)
            )

        exploded = tokenized.select(
            "document.doc_id", "origin.source", inline(transform("pieces", with_text))
        )
        return (
            exploded.drop("whole")
            .repartition("shard")
            .sortWithinPartitions("shard", "position", "offset")
        )


def cycle_weights(
    documents: DataFrame, weights: Sequence[float], *, source: str = "source"
) -> DataFrame:
    """Assign weights round-robin to sources sorted by code point, nulls last. Returns ``source, weight``."""
    sources = documents.select(col(source).alias("source")).distinct()
    weight_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(weights)
    return sources.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_repeats: int = 1,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 123,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, allocated by ``weights`` (``source, weight``).

    Each source is capped at ``max_repeats`` epochs, and any shortfall is redistributed to the others by weight.
    Each source contributes exactly its target, rounded to a whole word. Shards hold up to ``shard_blocks`` blocks and
    differ by at most one block. The result depends on the rows and the seed, never on row order or partitioning.

    Words are separated by ASCII whitespace. Null and empty texts have size 0 and are never sampled; long texts span
    multiple blocks. Null sources and ids are treated as ordinary values. Rows are deduplicated on id, source and
    text. A source without a positive weight contributes nothing, and multiple weights for one source are summed.
    Other columns are ignored, and empty input produces an empty mix. Sources may be arbitrarily skewed, but the
    list of sources must fit in one task.
    """
    if block_words < 1 or shard_blocks < 1 or max_repeats < 0 or total_share < 0:
        raise ValueError(
            "Blocks and shards need a positive size; repeats and the share cannot be negative"
        )
    renamed = documents.select(
        col(doc_id).alias("doc_id"),
        col(source).alias("source"),
        col(text).alias("text"),
    )
    row_hash = xxhash64(
        lit(seed), *(expr for name in renamed.columns for expr in (isnull(name), name))
    )
    document_key = struct(row_hash.alias("key"), "doc_id").alias("document")
    texts = renamed.select(document_key, struct("source").alias("origin"), "text")
    word_count = zeroifnull(regexp_count("text", lit(f"[^{_WHITESPACE_CHARS}]+"))).cast(
        "long"
    )
    sizes = storage.truncate_lineage(
        texts.select("document", "origin", word_count.alias("size")).distinct()
    )

    targets = _compute_source_targets(sizes, weights, total_share, max_repeats)
    sources, _ = session.broadcast_if_small(_with_quotas(targets, block_words))
    n_blocks, max_documents = sources.agg(
        zeroifnull(F.sum("blocks")), zeroifnull(F.max("n_documents"))
    ).first()
    shard_quotas = split_quotas(
        sources.select("origin", "blocks"),
        n_blocks,
        max(1, -(-n_blocks // shard_blocks)),
        seed,
    )
    sampled_blocks = _sample_blocks(
        shard_quotas.join(sources.drop("blocks"), "origin"), block_words, seed
    )
    pieces = _join_documents_to_blocks(
        _with_cumulative_words(sizes, max_documents), sampled_blocks, block_words
    )
    return MixPlan(texts, sizes.join(sources, "origin"), pieces)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count by water-filling, in order of capacity per unit weight. The level (words
    per unit of remaining weight) rises with each exhausted source and then falls, so its maximum is the solution.
    """
    source_stats = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = col("weight")
    capacity = col("source_size") * float(max_repeats)
    window = Window.orderBy(asc_nulls_last(capacity / weight), "origin")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = zeroifnull(
        F.sum(capacity).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum(weight).over(
        window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    level = (
        F.sum("source_size").over(full_window) * float(total_share) - allocated
    ) / remaining_weight
    levels = source_stats.join(
        source_weights.filter(weight > 0), "origin", "left"
    ).withColumn("level", level)
    target = least(capacity, zeroifnull(weight * F.max("level").over(full_window)))
    return levels.select("origin", "source_size", "n_documents", target.alias("target"))


def _with_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's quota in ``words`` and in ``blocks``, and its blocks per epoch (``epoch_blocks``)."""
    word_quota = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    epoch_blocks = _integer_divide(source_size + block_words - 1, block_words)
    block_quota = _integer_divide(
        word_quota, source_size
    ) * epoch_blocks + _integer_divide(
        word_quota % source_size + block_words - 1, block_words
    )
    return targets.withColumns(
        {"words": word_quota, "epoch_blocks": epoch_blocks, "blocks": block_quota}
    )


def split_quotas(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Randomly split the ``blocks`` of each ``origin``, ``n_blocks`` in total, across evenly sized shards.

    Returns ``shard, origin, first, blocks``: the shard takes ``blocks`` of the origin's draws, starting at ``first``.
    """
    first_shard = col("first_shard")
    end_shard = col("end_shard")
    node_quotas = col("quotas")
    left_counts = col("left")
    mid_shard = shiftright(first_shard + end_shard, 1)

    def block_offset(shard: Column) -> Column:
        return shard * (n_blocks // n_shards) + least(shard, lit(n_blocks % n_shards))

    def build_node(start: Column, end: Column, source_quotas: Column) -> Column:
        non_empty = F.filter(source_quotas, lambda quota: quota["blocks"] > 0)
        return struct(
            start.alias("first_shard"),
            end.alias("end_shard"),
            non_empty.alias("quotas"),
        )

    def deduct_blocks(quota: Column, count: Column) -> Column:
        return quota.withField("first", quota["first"] + count).withField(
            "blocks", quota["blocks"] - count
        )

    left_capacity = block_offset(mid_shard) - block_offset(first_shard)
    sampled_counts = multivariate_hypergeometric(
        col("counts"), left_capacity, xxhash64(lit(seed), first_shard, end_shard)
    )
    left_child = build_node(
        first_shard,
        mid_shard,
        zip_with(
            node_quotas,
            left_counts,
            lambda quota, count: quota.withField("blocks", count),
        ),
    )
    children = inline(
        array(
            left_child,
            build_node(
                mid_shard, end_shard, zip_with(node_quotas, left_counts, deduct_blocks)
            ),
        )
    )

    zero = lit(0).cast("long")
    root_quotas = sort_array(
        collect_list(struct("origin", zero.alias("first"), "blocks"))
    )
    nodes = quotas.agg(
        build_node(zero, zero + n_shards, root_quotas).alias("root")
    ).select("root.*")
    for depth in range((n_shards - 1).bit_length()):
        if depth and depth % 6 == 0:
            nodes = nodes.repartition(
                min(2**depth, session.shuffle_partitions(quotas.sparkSession))
            )
        with_counts = nodes.withColumn("counts", node_quotas["blocks"])
        nodes = (
            with_counts.withColumn("left", sampled_counts)
            .select(children)
            .filter(first_shard < end_shard)
        )
    return nodes.select(first_shard.alias("shard"), inline(node_quotas))


def _sample_blocks(shard_quotas: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per sampled block, with its ``block`` index in the source, word count, shard and position.

    Each epoch uses a new permutation of the source's full blocks and ends with the partial block, so draws within an
    epoch never overlap and only the source's final draw is truncated.
    """
    repartitioned = shard_quotas.repartition(
        session.shuffle_partitions(shard_quotas.sparkSession), "shard"
    )
    draws = repartitioned.withColumn(
        "draw", explode(sequence("first", col("first") + col("blocks") - 1))
    )
    source_size = col("source_size")
    draw = col("draw")
    epoch = _integer_divide(draw, col("epoch_blocks"))
    index = draw % col("epoch_blocks")
    n_full_blocks = _integer_divide(source_size, block_words)
    epoch_hash = xxhash64(lit(seed), "origin", epoch)
    stride = array(*map(lit, _STRIDES))[
        pmod(shiftright(epoch_hash, 56), lit(len(_STRIDES)))
    ]
    permuted = pmod(
        stride.cast("decimal(19)") * index.cast("decimal(17)") + epoch_hash,
        n_full_blocks,
    ).cast("long")
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(epoch_hash, draw), "origin", draw
    )
    return draws.select(
        "origin",
        when(index < n_full_blocks, permuted).otherwise(index).alias("block"),
        least(
            least(source_size, col("words") - epoch * source_size)
            - index * block_words,
            lit(block_words),
        ).alias("length"),
        epoch.alias("epoch"),
        "shard",
        (row_number().over(shard_window) - 1).alias("position"),
    )


def _with_cumulative_words(sizes: DataFrame, max_documents: int) -> DataFrame:
    """Add ``end``, the inclusive running word count per source. The result does not depend on the bucket count."""
    n_buckets = max(
        max_documents // _DOCUMENTS_PER_BUCKET,
        4 * session.shuffle_partitions(sizes.sparkSession),
    )
    bucket = shiftright("document.key", 64 - n_buckets.bit_length())
    return ordered.with_running_aggregates(
        sizes.filter("size > 0"),
        ["origin"],
        bucket,
        ["document"],
        end=ordered.total(col("size")),
    )


def _join_documents_to_blocks(
    document_offsets: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    doc_start = col("end") - col("size")
    block_start = col("block") * block_words
    spanned_blocks = sequence(
        _integer_divide(doc_start, block_words),
        _integer_divide(col("end") - 1, block_words),
    )
    piece_start = greatest(doc_start, block_start)
    piece_end = least("end", block_start + col("length"))
    joined = document_offsets.withColumn("block", explode(spanned_blocks)).join(
        sampled_blocks.hint("shuffle_hash"), ["origin", "block"]
    )
    return joined.filter(piece_start < piece_end).select(
        "document",
        "shard",
        "position",
        (piece_start - block_start).alias("offset"),
        "epoch",
        (piece_start - doc_start).alias("first_word"),
        (piece_end - piece_start).alias("n_words"),
        (piece_end - piece_start == col("size")).alias("whole"),
    )
