"""A Merkle tree manifest that commits to every row of a dataset with one digest (Merkle, 1987).

Each row is a leaf. The rows of a section, such as a language, form one tree ordered by key. The
roots of those trees, the subroots, form a top-level tree ordered by section. Given a trusted root,
a single row can be verified with an inclusion proof of logarithmic size, without the rest of the
dataset. A subroot serves the same purpose for a section that is distributed on its own.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.merkle import (
    PROOF_SCHEMA,
    Forest,
    compute_digest,
    compute_root_from_proof,
    rank_leaves,
)
from ratebook.operators.joins import salted_join, union_all
from ratebook.storage.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_FOREST_NAMES = ("sections", "summit")
_FOREST_TABLES = ("leaves", "nodes")
_FOREST_SIZES = ("fan_out", "n_leaves", "bands")


def leaf_digest(*fields: Column) -> Column:
    """Hash a row, encoding each field as `<byte length>:<text>`, or as `-` if it is null."""
    texts = (field.cast("string") for field in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return compute_digest(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))


def verify_proofs(proofs: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Recompute each row's root from its `proof` as `folded_root`, and compare it with `root`.

    The result is in `verified`, which is false if the leaf, proof or root is null.
    """
    computed_root = F.when(
        F.col(leaf_col).isNotNull(),
        compute_root_from_proof(F.col(leaf_col), F.col("proof")),
    )
    proofs = proofs.withColumn("folded_root", computed_root)
    return proofs.withColumn(
        "verified", (F.col("folded_root") == F.col("root")).eqNullSafe(True)
    )


@dataclass(frozen=True)
class Manifest:
    """The per-section trees (`sections`), the top-level tree (`summit`) and the hashed `fields`.

    Stores keys and digests, but no document text.
    """

    sections: Forest
    summit: Forest
    fields: Sequence[str]
    key: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        key: str = "doc_id",
        section: str = "lang",
        fan_out: int = 2,
        note: Column | None = None,
    ) -> "Manifest":
        """Build a manifest over the `fields` of `df`, reading it once and shuffling only digests.

        Null keys and sections sort first, and sections are in byte order. Rows with equal keys are
        ordered by digest, and each duplicate row gets its own leaf. Null and empty text have
        different digests, and text is never truncated before hashing. An empty table has no root
        and no proofs. Other columns are ignored. The optional `note` is stored with each leaf but
        not hashed, and can hold metadata such as the row's storage location.
        """
        leaves = df.select(
            F.col(key).alias("key"),
            F.col(section).alias("section"),
            leaf_digest(*map(F.col, fields)).alias("digest"),
            *([] if note is None else [note.alias("note")]),
        )
        ranked = rank_leaves(materialize(leaves), F.col("section"), ["key", "digest"])
        sections = Forest.grow(ranked, fan_out)
        subroots = sections.tops().toDF("section_tree", "section_size", "digest")
        top_tree = Forest.grow(
            rank_leaves(subroots, F.lit(0), ["section_tree"]), fan_out
        )
        return cls(sections, top_tree, tuple(fields), key)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by `save`."""
        settings = json.loads(spark.read.text(f"{path}/settings").first().value)
        for name in _FOREST_NAMES:
            tables = (
                spark.read.parquet(f"{path}/{name}/{table}") for table in _FOREST_TABLES
            )
            settings[name] = Forest(*tables, **settings[name])
        return cls(**settings)

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. It cannot be loaded until the write completes."""
        settings = {"fields": self.fields, "key": self.key}
        for name in _FOREST_NAMES:
            forest = getattr(self, name)
            settings[name] = {attr: getattr(forest, attr) for attr in _FOREST_SIZES}
            for table in _FOREST_TABLES:
                getattr(forest, table).write.parquet(f"{path}/{name}/{table}")
        one_row = self.summit.leaves.sparkSession.range(1, numPartitions=1)
        one_row.select(F.lit(json.dumps(settings))).write.text(f"{path}/settings")

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or None if the dataset is empty."""
        root_row = self.summit.tops().first()
        return root_row and root_row.digest

    def subroots(self) -> DataFrame:
        """Return the `n_rows` and `subroot` of each `section`."""
        first_leaves = self.sections.leaves.filter(F.col("lo") == 0).select(
            "tree", "section"
        )
        return first_leaves.join(self.sections.tops(), "tree").select(
            "section", F.col("size").alias("n_rows"), F.col("digest").alias("subroot")
        )

    def proofs(self, requested_rows: DataFrame | None = None) -> DataFrame:
        """Return each leaf's `key`, `section`, `leaf`, any `note`, `subroot`, `root` and `proof`.

        The proof lists the siblings `before` and `after` the path at each level, from the leaf
        through its subroot to the root. Pass `requested_rows` to limit the result to their keys.
        """
        leaves = self.sections.leaves
        if requested_rows is not None:
            keys = materialize(
                requested_rows.select(F.col(self.key).alias("key")).distinct()
            )
            leaves = salted_join(leaves, keys, ["key"], "left_semi")
        root_context = self.summit.tops().select(
            "tree",
            "size",
            F.array().cast(PROOF_SCHEMA).alias("proof"),
            F.col("digest").alias("crown"),
        )
        subroot_proofs = self.summit.paths(self.summit.leaves, root_context).select(
            F.col("section_tree").alias("tree"),
            F.col("section_size").alias("size"),
            "proof",
            F.struct(
                F.col("digest").alias("subroot"), F.col("crown").alias("root")
            ).alias("crown"),
        )
        leaves = leaves.drop("size").withColumnRenamed("digest", "leaf")
        leaf_proofs = self.sections.paths(leaves, materialize(subroot_proofs))
        return leaf_proofs.select(
            *leaves.drop("tree", "lo").columns, "crown.*", "proof"
        )

    def audit(self, df: DataFrame) -> DataFrame:
        """Reconcile a copy of the dataset against the manifest and return a `status` per `key`.

        A key is `intact` if its rows match exactly, `missing` if it is only in the manifest,
        `added` if it is only in `df`, and `altered` otherwise. Null is treated as a regular key.
        """
        expected = self.sections.leaves.select(
            "key", "digest", F.lit(True).alias("recorded")
        )
        digest = leaf_digest(*map(F.col, self.fields)).alias("digest")
        actual = df.select(
            F.col(self.key).alias("key"), digest, F.lit(True).alias("found")
        )
        n_recorded = F.sum("n_recorded")
        n_found = F.sum("n_found")
        status = (
            F.when(F.every(F.col("n_recorded") == F.col("n_found")), "intact")
            .when(n_found == 0, "missing")
            .when(n_recorded == 0, "added")
            .otherwise("altered")
        )
        return (
            union_all([expected, actual])
            .groupBy("key", "digest")
            .agg(
                F.count("recorded").alias("n_recorded"),
                F.count("found").alias("n_found"),
            )
            .groupBy("key")
            .agg(
                status.alias("status"),
                n_recorded.alias("n_recorded"),
                n_found.alias("n_found"),
            )
        )
