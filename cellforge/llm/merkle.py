"""Fingerprints of documents as Merkle trees over sections, paragraphs and phrases.

A blank line parts sections and a line break parts paragraphs; a phrase is a few words of a paragraph. A paragraph's hash is that
of its text, and every inner node is the hash of its children. Equal roots mean equal texts. Where roots differ, only
branches with different hashes are followed: they show where an edit is, and only their phrases are compared to tell how alike
two texts are. The written form holds the root and the phrases' codes in the tree's structure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to four words with the white space after them, or white space at a paragraph's start.
PHRASE = r"(?:[^\s]++\s*+){1,4}|\s++"


def sections_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n\n")


def merkle_root(text: Column) -> Column:
    """The root's hash: each node's is the SHA-256 of its children's, a paragraph's that of its text. Null counts as empty."""
    def above(children: Column) -> Column:
        return F.sha2(F.array_join(children, ""), 256)

    return above(F.transform(sections_of(text), lambda section: above(F.transform(F.split(section, "\n"), lambda paragraph: F.sha2(paragraph, 256)))))


def merkle_tree(text: Column) -> Column:
    """The branches of a text: for each section its ``hash`` and ``paragraphs``, each with its ``hash`` and phrase ``codes``.

    These hashes are short, as they only meet those at the same place of another tree. Null counts as empty.
    """
    def leaf(paragraph: Column) -> Column:
        codes = F.transform(F.regexp_extract_all(paragraph, F.lit(PHRASE), F.lit(0)), lambda phrase: F.hash(phrase))
        return F.struct(F.xxhash64(paragraph).alias("hash"), codes.alias("codes"))

    def branch(paragraphs: Column) -> Column:
        return F.struct(F.xxhash64(paragraphs["hash"]).alias("hash"), paragraphs.alias("paragraphs"))

    leaves = F.transform(sections_of(text), lambda section: F.transform(F.split(section, "\n"), leaf))
    return F.transform(leaves, branch)


def fingerprint(root: Column, tree: Column) -> Column:
    """The root and all codes: ``/`` starts a section, ``.`` a paragraph."""
    def written(paragraph: Column) -> Column:
        return F.array_join(F.transform(paragraph["codes"], lambda code: F.hex(code.bitwiseAND(F.lit(0xFFFFFFFF)))), ",")

    return F.concat(root, F.lit("/"), F.array_join(F.transform(tree, lambda section: F.array_join(F.transform(section["paragraphs"], written), ".")), "/"))


def differing(tree: Column, other: Column) -> Column:
    """The paragraphs of a tree that the other lacks at their place: ``section``, ``paragraph`` (from 0) and ``codes``.

    Sections with equal hashes are not looked into.
    """
    def inside(section: Column, at: Column) -> Column:
        there = F.get(other, at)
        places = F.transform(section["paragraphs"], lambda paragraph, k: F.struct(
            at.alias("section"), k.alias("paragraph"), paragraph["codes"].alias("codes"), F.coalesce(F.get(there["paragraphs"], k)["hash"] == paragraph["hash"], F.lit(False)).alias("same")))
        return F.when(F.coalesce(there["hash"] == section["hash"], F.lit(False)), F.filter(places, lambda place: F.lit(False))).otherwise(F.filter(places, lambda place: ~place["same"]))

    return F.flatten(F.transform(tree, inside))


def n_phrases(paragraphs: Column) -> Column:
    return F.aggregate(paragraphs, F.lit(0), lambda total, paragraph: total + F.size(paragraph["codes"]))


def likeness(tree: Column, other: Column) -> Column:
    """The share of two trees' phrases that both have, 0 to 1; two trees without phrases are alike.

    Phrases in branches with equal hashes are shared. Those of the differing branches are compared as sets, so that a text
    that an edit has moved is still found.
    """
    mine, theirs = differing(tree, other), differing(other, tree)
    every = F.aggregate(tree, F.lit(0), lambda total, section: total + n_phrases(section["paragraphs"]))
    same = every - n_phrases(mine)
    left, right = (F.array_distinct(F.flatten(F.transform(side, lambda place: place["codes"]))) for side in (mine, theirs))
    total = 2 * same + F.size(left) + F.size(right)
    return F.when(total == 0, 1.0).otherwise(2.0 * (same + F.size(F.array_intersect(left, right))) / total)


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``tree`` and ``fingerprint`` added, which replace columns of these names.

    Null and empty texts have the fingerprint of the empty text. Rows are handled one by one, so repeated rows have
    equal fingerprints, and no row or column of an empty table is lost.
    """
    with_tree = docs.withColumn("tree", merkle_tree(F.col(f"`{text}`")))
    return with_tree.withColumn("fingerprint", fingerprint(merkle_root(F.col(f"`{text}`")), F.col("tree")))
