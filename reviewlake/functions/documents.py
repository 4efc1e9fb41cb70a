"""Documents whose keys differ from row to row, as ``map<string, variant>``.

``prune`` works on a table's schema: a key that one document lacks becomes a
null of its column.  Here each document keeps exactly the keys that it came
with, and the same rules remove keys from it row by row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.functions.prune import Rule

DOCUMENT = "map<string,variant>"


def as_document(value: Column) -> Column:
    """The keys of a JSON object; null if it is anything else."""
    return F.try_variant_get(value, "$", DOCUMENT)


def as_items(value: Column) -> Column:
    """The elements of a JSON array; null if it is anything else."""
    return F.try_variant_get(value, "$", "array<variant>")


def without_keys(document: Column, keys: Column) -> Column:
    return F.map_filter(document, lambda key, _: ~F.array_contains(keys, key))


def prune_document(document: Column, rule: Rule) -> Column:
    """``document`` without what ``rule`` removes, at any depth.  Missing paths
    are ignored; null objects and null elements stay null."""
    if rule.names or rule.sweep:
        def kept(key: Column, _: Column) -> Column:
            swept = key.rlike(rule.sweep) if rule.sweep else F.lit(False)
            return ~(key.isin(*rule.names) | swept)
        document = F.map_filter(document, kept)
    if not rule.children:
        return document

    def pruned(key: Column, value: Column) -> Column:
        result = value
        for name, child in rule.children.items():
            result = F.when(key == name, _prune_value(value, child)).otherwise(result)
        return result

    return F.transform_values(document, pruned)


def _prune_value(value: Column, rule: Rule) -> Column:
    """An object, or each object of an array, by ``rule``; other values as they are."""
    def one(v: Column) -> Column:
        return F.coalesce(F.to_variant_object(prune_document(as_document(v), rule)), v)

    return F.coalesce(F.to_variant_object(prune_document(as_document(value), rule)),
                      F.to_variant_object(F.transform(as_items(value), one)), value)


def document_json(document: Column) -> Column:
    """A document as JSON text, nulls written out."""
    return F.to_json(F.to_variant_object(document))
