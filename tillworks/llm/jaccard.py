"""An exact n-gram Jaccard self-join, computed as a blocked sparse product of the document by n-gram incidence matrix.

Documents with identical shingle sets share one matrix row. As in any sparse product, a symbolic phase first finds the
blocks that can contain a result: column frequencies are counted over the whole corpus, and prefix filtering keeps only
each row's rarest few columns, if any. Rows that share a prefix column form candidate groups (``family``), which are
split into tiles of bounded size. The numeric phase multiplies two tiles at a time, accumulates the overlap counts, and
discards pairs below the minimum overlap for their set sizes. Candidate pairs never leave that task.

Words are split on ASCII whitespace, with A to Z lower-cased. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.llm import incidence
from tillworks.llm.tables import (
    join_findings,
    materialize_and_clean_up,
    deduplicate_by_id,
    read_table,
)
from tillworks.llm.tasks import compute_bucket_count, map_shards, make_text_udf
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.scratch import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
TILE_ENTRIES = 1 << 18
MAX_HOT_COLUMNS = 100_000
# Fixed per-row overhead, in entries. It caps a tile of short documents at about a thousand rows.
_ROW_WEIGHT = 256
_EDGE_SCHEMA = "doc_id long, other_id long"


def _broadcast_hot_columns(
    texts: DataFrame, shingle_words: int, num_buckets: int
) -> Broadcast:
    """Broadcast the most frequent columns, which would skew a bucket. This affects load balance, never the result."""
    shard_counts = map_shards(
        texts,
        partial(incidence.common_columns, shingle_words, num_buckets),
        "column long, holders long",
    )
    ranked_columns = (
        shard_counts.groupBy("column")
        .agg(F.sum("holders").alias("holders"))
        .orderBy(desc("holders"), "column")
    )
    return texts.sparkSession.sparkContext.broadcast(
        ranked_columns.limit(MAX_HOT_COLUMNS).toArrow()["column"].combine_chunks()
    )


class _SimilarityJoin:
    """The materialized stages of one similarity join. Each matrix row is identified by its smallest document id."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, tile_entries: int
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie above 0 and be 1 at most")
        spark = docs.sparkSession
        self._tile_entries = tile_entries
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        num_buckets = compute_bucket_count(docs)
        describe_rows = partial(incidence.describe_rows, shingle_words, num_buckets)
        row_stats = make_text_udf(
            spark, describe_rows, "struct<row: long, size: long, width: long>"
        )("text")
        self.documents = materialize(
            docs.select("doc_id", row_stats.alias("set")).select("doc_id", "set.*")
        )
        grouped_by_row = self.documents.filter("size > 0").groupBy(
            "row", "size", "width"
        )
        self.rows = grouped_by_row.agg(F.min("doc_id").alias("doc_id"))
        self._entries = self._meeting_entries(docs, shingle_words, num_buckets)
        self.families = self._form_families()
        shingles = make_text_udf(
            spark, partial(incidence.shingle_sets, shingle_words), "array<long>"
        )("text")
        candidates = join_findings(
            docs, self.families.select("doc_id"), "doc_id", "left_semi"
        )
        self._sets = materialize(
            candidates.select("doc_id", shingles.alias("shingles"))
        )

    def _meeting_entries(
        self, docs: DataFrame, shingle_words: int, num_buckets: int
    ) -> DataFrame:
        """Return the prefix entries whose column is in several rows' prefixes, with that row count as ``crowd``."""
        threshold = self._threshold
        texts = docs.select("text")
        hot_columns = _broadcast_hot_columns(texts, shingle_words, num_buckets)
        partition_by_column = partial(
            incidence.entries_by_column, shingle_words, num_buckets, hot_columns
        )
        entries = map_shards(
            texts, partition_by_column, "bucket int, column array<int>, row array<long>"
        )
        shared_entries = entries.groupBy("bucket").applyInArrow(
            lambda bucket: incidence.find_shared_entries(num_buckets, bucket),
            "bucket int, row array<long>, column array<long>, holders array<int>",
        )
        bucketed_rows = self.rows.withColumn(
            "bucket", pmod("row", lit(num_buckets)).cast("int")
        )
        prefix_entries = materialize(
            shared_entries.groupBy("bucket")
            .cogroup(bucketed_rows.groupBy("bucket"))
            .applyInArrow(
                lambda left, right: incidence.select_prefix_entries(
                    threshold, left, right
                ),
                "doc_id long, size long, column long, reach long",
            )
        )
        column_stats = prefix_entries.groupBy("column").agg(
            count("*").alias("crowd"), F.min("size").alias("smallest")
        )
        candidate_entries = lookup(
            prefix_entries, column_stats.filter("crowd > 1"), "column", "inner"
        ).filter("reach >= smallest")
        return materialize(candidate_entries.drop("smallest"))

    def _form_families(self) -> DataFrame:
        """Assign each row a ``family``, keyed by the most frequent prefix column of that row or a neighbouring row."""
        top_columns = self._entries.groupBy("doc_id", "size").agg(
            F.max(struct("crowd", "column")).alias("best")
        )
        top_columns = materialize(top_columns)
        grouped_by_column = self._entries.join(
            top_columns.drop("size"), "doc_id"
        ).groupBy("column")
        family_keys = grouped_by_column.agg(
            F.max("best").getField("column").alias("family")
        )
        return materialize(
            lookup(
                top_columns.select("doc_id", "size", "best.column"),
                family_keys,
                "column",
            ).drop("column")
        )

    def across(self, families: DataFrame) -> DataFrame:
        """Pair each row with every other family (``partner``) in which the size bounds allow a match."""
        entries = materialize(
            self._entries.join(families.select("doc_id", "family"), "doc_id")
        )
        partner_bounds = entries.groupBy("column", col("family").alias("partner")).agg(
            F.min("size").alias("smallest"), F.max("reach").alias("furthest")
        )
        is_candidate = expr(
            "family != partner AND reach >= smallest AND size <= furthest"
        )
        candidates = lookup(entries, partner_bounds, "column", "inner", is_candidate)
        return candidates.select("doc_id", "size", "family", "partner").distinct()

    def multiply(
        self,
        candidates: DataFrame,
        kernel: Callable,
        schema: str,
        first_tile_only: bool = False,
    ) -> DataFrame:
        """Run ``kernel`` on each tile of candidates paired with every tile of the partner family, or only its first."""
        threshold = self._threshold
        tile_counts = candidates.groupBy("family", "partner").agg(
            self.tile_count().alias("tiles")
        )
        partner_tile_counts = tile_counts.toDF("partner", "family", "partner_tiles")
        tiled = lookup(
            candidates,
            tile_counts.join(partner_tile_counts, ["family", "partner"]),
            ["family", "partner"],
            "inner",
        )
        tiled = tiled.withColumn("tile", pmod(xxhash64("doc_id"), "tiles"))
        last_tile = when(lit(first_tile_only) & (col("tile") > 0), 0).otherwise(
            col("partner_tiles") - 1
        )
        replicated = lookup(tiled, self._sets, "doc_id", "inner").withColumn(
            "other", explode(sequence(lit(0), last_tile))
        )
        block_key = sort_array(
            array(xxhash64("family", "tile"), xxhash64("partner", "other"))
        )
        blocks = replicated.select(
            xxhash64(block_key).alias("block"), "doc_id", "shingles"
        ).groupBy("block")
        return blocks.applyInArrow(lambda block: kernel(threshold, block), schema)

    def tile_count(self) -> Column:
        return ceil(F.sum(col("size") + _ROW_WEIGHT) / self._tile_entries)


def _pair_within_families(families: DataFrame) -> DataFrame:
    return families.select("doc_id", "size", "family", col("family").alias("partner"))


def _build_connecting_edges(similarity_join: _SimilarityJoin) -> DataFrame:
    """Return edges that give the same connected components as the full similarity graph.

    A multi-tile family is initially compared only against its first tile. This connects a large cluster of
    near-duplicates in linear time. Rows that are already connected need no further comparison, so each large
    component becomes its own family and is compared only against other families.
    """
    families = similarity_join.families
    edges = materialize(
        similarity_join.multiply(
            _pair_within_families(families),
            incidence.spanning_links,
            _EDGE_SCHEMA,
            first_tile_only=True,
        )
    )
    large_families = (
        families.groupBy("family")
        .agg(similarity_join.tile_count().alias("tiles"))
        .filter("tiles > 1")
    )
    if large_families.isEmpty():
        candidates = similarity_join.across(families)
    else:
        rows_with_roots = _with_component_roots(
            lookup(families, large_families, "family"), edges
        )
        component_flags = (
            rows_with_roots.filter("tiles > 1")
            .groupBy("root")
            .agg((similarity_join.tile_count() > 1).alias("connected"))
        )
        family_key = when(col("connected"), xxhash64("root")).otherwise(col("family"))
        families = materialize(
            lookup(rows_with_roots, component_flags, "root").withColumn(
                "family", family_key
            )
        )
        candidates = similarity_join.across(families).unionByName(
            _pair_within_families(families.filter("NOT connected"))
        )
    return edges.unionByName(
        similarity_join.multiply(
            materialize(candidates), incidence.spanning_links, _EDGE_SCHEMA
        )
    )


def _with_component_roots(df: DataFrame, edges: DataFrame) -> DataFrame:
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    return df.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))


def find_similar_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``threshold``. A text
    shorter than ``shingle_words`` counts as one shingle. A text that is null or has no words has no shingles and
    matches nothing. Rows with a null id are dropped, and the rest are deduplicated by id. ``tile_entries`` affects
    only speed and memory.
    """

    def compute_components() -> DataFrame:
        similarity_join = _SimilarityJoin(
            _deduplicate_by_doc_id(docs), shingle_words, threshold, tile_entries
        )
        roots = _with_component_roots(
            similarity_join.rows, _build_connecting_edges(similarity_join)
        ).select("row", "size", "root")
        docs_with_roots = lookup(similarity_join.documents, roots, ["row", "size"])
        return docs_with_roots.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(root, doc_id) AS component_id"
        )

    return materialize_and_clean_up(docs.sparkSession, compute_components)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return the similar document pairs as ``doc_id``, a greater ``other_id`` and their ``jaccard`` similarity.

    Documents with identical shingle sets are each paired once with the smallest id among them, and only that id
    appears in pairs between different sets. Nulls, short texts and duplicate ids are handled as in
    ``find_similar_components``.
    """

    def compute_pairs() -> DataFrame:
        similarity_join = _SimilarityJoin(
            _deduplicate_by_doc_id(docs), shingle_words, threshold, tile_entries
        )
        candidates = materialize(
            similarity_join.across(similarity_join.families).unionByName(
                _pair_within_families(similarity_join.families)
            )
        )
        similar_pairs = similarity_join.multiply(
            candidates, incidence.all_links, f"{_EDGE_SCHEMA}, jaccard double"
        ).distinct()
        members = similarity_join.documents.selectExpr(
            "row", "size", "doc_id AS other_id"
        )
        identical_pairs = lookup(
            members, similarity_join.rows, ["row", "size"], "inner"
        ).filter("doc_id < other_id")
        return similar_pairs.unionByName(
            identical_pairs.selectExpr("doc_id", "other_id", "1D AS jaccard")
        )

    return materialize_and_clean_up(docs.sparkSession, compute_pairs)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all its columns.

    Documents without words match nothing, so all are kept. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    duplicate_ids = (
        find_similar_components(docs, shingle_words, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return join_findings(deduplicate_by_id(docs), duplicate_ids, "doc_id", "left_anti")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.9."""
    return find_similar_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
