"""All test rows are synthetic; some rows and proofs are deliberately tampered with."""

from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratebook.llm import merkle
from ratebook.llm.manifest import Manifest, verify_proofs
from ratebook.llm.queries import document_proofs
from ratebook.storage.scratch import materialize
from tests.compare import to_multiset
from tests.llm.texts import CLASHING_COLUMNS, EDGE_CASE_ROWS

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def table(spark, rows):
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "key", "digest", "tree", "lo"], F.lit("extra")
    )
    return spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns)


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def reference_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[tuple]]:
    """Build a Merkle tree level by level and return its root and each leaf's sibling hashes."""
    proofs, positions = [()] * len(nodes), range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf, (group, offset) in enumerate(
            divmod(position, fan_out) for position in positions
        ):
            proofs[leaf] += (
                ("".join(groups[group][:offset]), "".join(groups[group][offset + 1 :])),
            )
        nodes, positions = list(map(digest, groups)), [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def reference_merkle_proofs(rows, fan_out=2) -> Counter:
    sections = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    ):
        sections[row[2] is not None, (row[2] or "").encode()].append(row)
    sorted_sections = [sections[name] for name in sorted(sections)]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, section)), fan_out)
        for section in sorted_sections
    ]
    root, section_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return Counter(
        (row[0], plain_leaf(row), subroot, root, leaf_proof + section_proof)
        for section, (subroot, leaf_proofs), section_proof in zip(
            sorted_sections, trees, section_proofs
        )
        for row, leaf_proof in zip(section, leaf_proofs)
    )


def found(proofs_df, key="key") -> Counter:
    rows = proofs_df.select(key, "leaf", "subroot", "root", "proof").collect()
    return Counter((*row[:-1], tuple(map(tuple, row.proof))) for row in rows)


@pytest.mark.parametrize(("fan_out", "tile_nodes"), [(2, 256), (2, 4), (3, 9)])
def test_small_tree_proofs_match_reference(spark, monkeypatch, fan_out, tile_nodes):
    monkeypatch.setattr(merkle, "TILE_NODES", tile_nodes)
    sizes = [*range(1, 11), 15, 16, 17, 27, 28, 64]
    rows = [
        (-n * 100 + size, "s", f"l{size}", n, f"t{n}")
        for size in sizes
        for n in range(size)
    ]
    manifest = Manifest.build(table(spark, rows), fan_out=fan_out)
    assert found(manifest.proofs()) == reference_merkle_proofs(rows, fan_out)


def test_every_edge_case_row_becomes_a_leaf(spark):
    rows = [
        (i, None, [None, "", "é", "z"][n % 4], None, t)
        for n, (i, t) in enumerate(EDGE_CASE_ROWS)
    ]
    rows += [(1, "-", "z", -5, "1:x")] * 3 + [(None,) * 5]
    manifest = Manifest.build(table(spark, rows))
    assert found(manifest.proofs()) == reference_merkle_proofs(rows)
    sizes = Counter(row[2] for row in rows)
    assert to_multiset(manifest.subroots(), "section", "n_rows") == Counter(
        sizes.items()
    )


def test_single_row_is_its_own_root_and_empty_manifest_has_no_root(spark):
    row = (1, "s", "en", 1, "a")
    single_row_manifest = Manifest.build(table(spark, [row]))
    leaf = plain_leaf(row)
    assert found(single_row_manifest.proofs()) == {(1, leaf, leaf, leaf, ()): 1}
    empty_manifest = Manifest.build(table(spark, []))
    assert empty_manifest.root() is None and empty_manifest.proofs().count() == 0
    with pytest.raises(ValueError):
        merkle.Forest.grow(empty_manifest.sections.leaves, fan_out=1)


def test_reloaded_manifest_proves_selected_rows_and_detects_tampering(spark, target):
    rows = [(n, "s", "ab"[n % 2], n, f"t{n}") for n in range(20)]
    Manifest.build(table(spark, rows), note=F.col("n_chars") * 2).save(target)
    manifest = Manifest.load(spark, target)
    proofs_df = materialize(
        manifest.proofs(table(spark, rows[3:5] * 2 + [(99, *rows[0][1:])]))
    )
    assert found(proofs_df) == {
        row: 1 for row in reference_merkle_proofs(rows) if row[0] in (3, 4)
    }
    assert to_multiset(verify_proofs(proofs_df), "note", "folded_root", "verified") == {
        (note, manifest.root(), True): 1 for note in (6, 8)
    }
    for column, tampered_expr in (
        ("leaf", "root"),
        ("proof", "reverse(proof)"),
        ("leaf", "string(NULL)"),
    ):
        assert to_multiset(
            verify_proofs(proofs_df.withColumn(column, F.expr(tampered_expr))),
            "verified",
        ) == {(False,): 2}

    tampered_rows = [
        *rows[2:],
        rows[2],
        (1, "s", "b", 1, "other"),
        (None, *rows[0][1:]),
    ]
    changed_df = manifest.audit(table(spark, tampered_rows)).filter(
        "status != 'intact'"
    )
    assert dict(changed_df.select("key", "status").collect()) == {
        0: "missing",
        1: "altered",
        2: "altered",
        None: "added",
    }


def test_ranking_and_proofs_for_skewed_section_are_distributed_across_tasks(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates_df = spark.range(10_000, numPartitions=2).selectExpr(
        "1 AS doc_id", "'en' AS lang"
    )
    manifest = Manifest.build(duplicates_df, fields=["doc_id"])
    files_df = manifest.sections.leaves.select("_metadata.file_path")
    verified_df = verify_proofs(manifest.proofs()).select(
        "verified", F.spark_partition_id().alias("task")
    )
    rows_per_task = to_multiset(verified_df)
    assert (
        max(to_multiset(files_df).values()) < 5000
        and max(rows_per_task.values()) < 1500
    )
    assert rows_per_task.total() == 10_000 and all(
        verified for verified, _ in rows_per_task
    )


def test_sample_proofs_match_reference(spark, sample_source):
    source_table = pq.read_table(sample_source / "documents.parquet")
    rows = list(
        zip(
            *(
                source_table[column.split()[0]].to_pylist()
                for column in SCHEMA.split(", ")
            )
        )
    )
    proofs_df = document_proofs(spark, sample_source).filter("verified")
    assert found(proofs_df, "doc_id") == reference_merkle_proofs(rows)
