"""Exact and near-duplicate clustering with Order MinHash and banded alignment.

Texts with identical words are deduplicated first, and the rest are bucketed by signature. Bucket members are
compared with a few pivots rather than pairwise. The clusters found so far prune most other candidate pairs, and
this repeats until none remain. It gives the same clusters as aligning every colliding pair, at a cost of only a
few alignments per member of a near-duplicate group.

A large bucket may hold many similar texts that fall below the threshold, which pivots cannot prune. Its members
are instead rebucketed by their rarest shingles, which guarantees that near duplicates still share a bucket.

Hot digests, buckets and pivots are counted with partial aggregation and joined between materialised tables, so
that adaptive query execution can split skewed keys across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof.llm.components import find_connected_components
from pennyproof.llm.order_minhash import OrderMinHash
from pennyproof.llm.rare_shingles import assign_rare_shingle_buckets
from pennyproof.operators.dedup import find_duplicate_keys
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.joins import split_by_key_bitmap
from pennyproof.session import working_folder

LARGE_BUCKET_THRESHOLD = 32
FIRST_PIVOTS, PIVOT_GROWTH = 3, 16


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Assign each row of `docs` to a cluster, returning its integer `doc_id`, `class_id` and `is_duplicate`.

    A cluster is a connected component of near duplicates. Its `class_id` is its lowest id, and all other members
    are flagged as duplicates. Texts shorter than one shingle match only if their words are identical; null, empty
    and blank texts match each other. Rows with the same id are one document in one cluster. Rows with a null id
    are not compared and have no cluster. Other columns are ignored. Empty input gives empty output.
    """
    clustered_docs = docs.select("doc_id").join(
        _find_duplicate_clusters(docs, method), "doc_id", "left"
    )
    is_duplicate = F.coalesce(F.col("class_id") != F.col("doc_id"), F.lit(False)).alias(
        "is_duplicate"
    )
    return clustered_docs.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), is_duplicate
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Drop the rows that `cluster_near_duplicates` flags as duplicates, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    clusters = _find_duplicate_clusters(docs, method)
    excluded_ids = clusters.filter("class_id != doc_id OR rows > 1")
    repeated_ids = clusters.filter("class_id = doc_id AND rows > 1")
    candidates, non_candidates = split_by_key_bitmap(docs, excluded_ids, "doc_id")
    false_positives = candidates.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    repeated_docs = split_by_key_bitmap(docs, repeated_ids, "doc_id")[0].join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    return non_candidates.union(false_positives).union(
        repeated_docs.dropDuplicates(["text"])
    )


def _find_duplicate_clusters(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return `doc_id`, `class_id` and exact-match row count (`rows`) for duplicates and ids with an exact match."""
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    sketched_docs = docs.select("doc_id", method.sketch().alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    with working_folder(docs.sparkSession, "near-duplicates") as work_dir:
        sketches = materialize_as_parquet(sketched_docs, work_dir)
        digests = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("rows")
        )
        repeated_digests = materialize_as_parquet(digests.filter("rows > 1"), work_dir)
        exact_matches = materialize_as_parquet(
            sketches.join(repeated_digests, "digest").select(
                "doc_id", "digest", "original"
            ),
            work_dir,
        )
        exact_duplicates = exact_matches.filter("doc_id != original")
        canonical_sketches = sketches.join(
            exact_duplicates, ["doc_id", "digest"], "left_anti"
        )
        # An id with multiple texts merges their clusters, so its exact matches must also be added as edges.
        repeated_ids = materialize_as_parquet(
            find_duplicate_keys(sketches, "doc_id"), work_dir
        )
        known_edges = exact_duplicates.join(repeated_ids, "doc_id", "left_semi").select(
            "doc_id", "original"
        )

        near_clusters = _link_near_duplicates(
            docs, canonical_sketches, known_edges, method, work_dir
        )
        exact_clusters = exact_matches.join(
            near_clusters.withColumnRenamed("doc_id", "original"), "original", "left"
        )
        exact_clusters = exact_clusters.selectExpr(
            "doc_id", "ifnull(class_id, original) AS class_id", "1 AS rows"
        )
        grouped_by_id = exact_clusters.union(
            near_clusters.withColumn("rows", F.lit(0))
        ).groupBy("doc_id")
        return materialize_as_parquet(
            grouped_by_id.agg(
                F.min("class_id").alias("class_id"), F.sum("rows").alias("rows")
            )
        )


def _link_near_duplicates(
    docs: DataFrame,
    sketches: DataFrame,
    known_edges: DataFrame,
    method: OrderMinHash,
    work_dir: str,
) -> DataFrame:
    """Return `doc_id` and `class_id` for each id connected to a lower id by near duplicates or `known_edges`."""
    collisions = materialize_as_parquet(
        _find_bucket_collisions(sketches, work_dir), work_dir
    )
    in_large_bucket = (F.max("size") > LARGE_BUCKET_THRESHOLD).alias("crowded")
    candidate_ids = materialize_as_parquet(
        collisions.groupBy("doc_id").agg(
            F.max("length").alias("length"), in_large_bucket
        ),
        work_dir,
    )
    texts = materialize_as_parquet(
        _distinct_after_join(
            split_by_key_bitmap(docs, candidate_ids, "doc_id")[0].join(
                candidate_ids, "doc_id"
            )
        ),
        work_dir,
    )

    small_bucket_members = (
        collisions.filter(F.col("size") <= LARGE_BUCKET_THRESHOLD)
        .drop("size")
        .withColumn("matches", F.col("length"))
    )
    members = small_bucket_members.unionByName(
        assign_rare_shingle_buckets(texts.filter("crowded"), method)
    )
    max_candidate_length = method.longest_partner(
        F.col("length"), F.col("matches")
    ).alias("reach")
    members = materialize_as_parquet(
        members.select("bucket", "doc_id", "length", max_candidate_length), work_dir
    )
    clusters = find_connected_components(known_edges, work_dir).toDF(
        "doc_id", "class_id"
    )
    num_pivots = FIRST_PIVOTS
    while not members.isEmpty():
        candidates = _choose_pivots(members, clusters, num_pivots, work_dir)
        edges = materialize_as_parquet(
            _aligned(_generate_candidate_pairs(candidates), texts, method), work_dir
        )
        if not edges.isEmpty():
            clusters = find_connected_components(edges.union(clusters), work_dir).toDF(
                "doc_id", "class_id"
            )
        members = candidates.filter(
            ~F.col("is_pivot") & (F.col("outsiders") > num_pivots)
        ).select(members.columns)
        num_pivots *= PIVOT_GROWTH
    return clusters


def _find_bucket_collisions(sketches: DataFrame, work_dir: str) -> DataFrame:
    """Return `bucket`, `doc_id`, `length` and bucket `size` for each member of a bucket with multiple members."""
    members = sketches.select(
        F.explode("signatures").alias("bucket"), "doc_id", "length"
    )
    shared_buckets = materialize_as_parquet(
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"),
        work_dir,
    )
    return _distinct_after_join(members.join(shared_buckets, "bucket"))


def _distinct_after_join(joined: DataFrame) -> DataFrame:
    """Deduplicate a join result. A plain `distinct` reuses the join's partitioning, which prevents skew splitting."""
    return joined.select(F.struct("*").alias("row")).distinct().select("row.*")


def _choose_pivots(
    members: DataFrame, clusters: DataFrame, num_pivots: int, work_dir: str
) -> DataFrame:
    """Return the members that could still merge two clusters, with their `class_id` and an `is_pivot` flag.

    Every cross-cluster pair includes a member outside the bucket's largest cluster (counted in `outsiders`). About
    `num_pivots` of these are sampled by id hash, so buckets with the same members choose the same pivots. The
    member with the most slack (`reach` - `length`) is also a pivot, as it is the most likely cluster centre.
    """
    members = members.join(clusters, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )
    id_hash = F.pmod(F.xxhash64("doc_id"), 1 << 30)
    centre_score = F.shiftleft(F.col("reach") - F.col("length"), 30) - id_hash
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        F.count("*").alias("size"),
        F.min("length").alias("shortest"),
        F.max(centre_score).alias("centre"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.max_by("class_id", F.struct("size", "class_id")).alias("largest"),
        F.min("shortest").alias("shortest"),
        F.max("centre").alias("centre"),
    )
    is_sampled = (F.col("class_id") != F.col("largest")) & (
        id_hash / (1 << 30) * F.col("outsiders") < num_pivots
    )
    return materialize_as_parquet(
        members.join(
            materialize_as_parquet(bucket_stats.filter("outsiders > 0"), work_dir),
            "bucket",
        )
        .filter("reach >= shortest")
        .select(
            *members.columns,
            "outsiders",
            (is_sampled | (centre_score == F.col("centre"))).alias("is_pivot"),
        ),
        work_dir,
    )


def _generate_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Return the distinct member-pivot pairs that span two clusters and pass the length filter."""
    pivots = candidates.filter("is_pivot").select(
        "bucket", F.struct("doc_id", "class_id", "length", "reach").alias("p")
    )
    return (
        candidates.join(pivots, "bucket")
        .filter("class_id != p.class_id AND length <= p.reach AND p.length <= reach")
        .select(
            F.greatest("doc_id", "p.doc_id").alias("one"),
            F.least("doc_id", "p.doc_id").alias("other"),
        )
        .distinct()
    )


def _aligned(pairs: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    for side in ("one", "other"):
        pairs = pairs.join(
            texts.select(
                F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")
            ),
            side,
        )
    return pairs.filter(method.are_similar("one_text", "other_text")).select(
        "one", "other"
    )
