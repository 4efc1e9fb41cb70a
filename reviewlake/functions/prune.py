"""Delete fields of nested records by rule, on any input schema.

Rules are denylists: they name fields to remove, and may also *sweep* one
object, removing every field whose name matches a pattern (case-sensitive,
unanchored, and never descending into children).  Anything a rule does not
name is kept, including fields unknown when the rule was written.

The rules are resolved against the DataFrame's schema in Python, once, when
the plan is built, and become ``dropFields``/``withField``/``transform``
expressions that run inside whole-stage code generation.  Paths that do not
exist are ignored; null objects and null array elements stay null.

Typed records cannot hold an empty object, so an object whose fields are
all removed is removed itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

URL_PATTERN = "_url"


@dataclass
class Rule:
    """What to remove from one object (a struct, or each element of an array
    of structs): ``names`` exactly, plus every field matching ``sweep`` if set.
    ``children`` holds rules for nested objects kept by this one."""

    names: tuple = ()
    sweep: str | None = None
    children: dict = field(default_factory=dict)

    def child(self, name: str) -> "Rule":
        return self.children.setdefault(name, Rule())


def rule_from_paths(paths) -> Rule:
    """A rule that removes each dotted path, e.g. ``user.node_id``."""
    root = Rule()
    for path in paths:
        parts = path.split(".")
        node = root
        for part in parts[:-1]:
            node = node.child(part)
        node.names = tuple(node.names) + (parts[-1],)
    return root


def _removed(struct: T.StructType, rule: Rule) -> list[str]:
    names = set(rule.names)
    pattern = re.compile(rule.sweep) if rule.sweep else None
    return [f.name for f in struct.fields
            if f.name in names or (pattern is not None and pattern.search(f.name))]


def prune_value(value: Column, dtype: T.DataType, rule: Rule):
    """Expression for ``value`` with ``rule`` applied; ``None`` when the whole
    object is to be removed.  Arrays of structs apply the rule per element."""
    if isinstance(dtype, T.ArrayType):
        inner = dtype.elementType
        if not isinstance(inner, (T.StructType, T.ArrayType)):
            return value
        probe = prune_value(F.lit(None), inner, rule)
        if probe is None:
            return None
        return F.transform(value, lambda x: prune_value(x, inner, rule))
    if not isinstance(dtype, T.StructType):
        return value
    removed = _removed(dtype, rule)
    if len(removed) == len(dtype.fields):
        return None
    out = value
    by_name = {f.name: f for f in dtype.fields}
    for name, child_rule in rule.children.items():
        if name in removed or name not in by_name:
            continue
        child = by_name[name]
        if not isinstance(child.dataType, (T.StructType, T.ArrayType)):
            continue
        new_child = prune_value(value.getField(name), child.dataType, child_rule)
        if new_child is None:
            removed.append(name)
        else:
            out = out.withField(name, new_child)
    if removed:
        if len(set(removed)) == len(dtype.fields):
            return None
        out = out.dropFields(*removed)
    return out


def apply_rule(df: DataFrame, rule: Rule) -> DataFrame:
    """Apply ``rule`` to the top level of ``df`` (its columns) and below."""
    removed = set(_removed(df.schema, rule))
    cols = []
    for f in df.schema.fields:
        if f.name in removed:
            continue
        child_rule = rule.children.get(f.name)
        if child_rule is None:
            cols.append(F.col(f"`{f.name}`"))
            continue
        pruned = prune_value(F.col(f"`{f.name}`"), f.dataType, child_rule)
        if pruned is not None:
            cols.append(pruned.alias(f.name))
    return df.select(*cols)


def drop_paths(df: DataFrame, paths) -> DataFrame:
    """Delete the named dotted paths wherever they exist (case-sensitive)."""
    return apply_rule(df, rule_from_paths(paths))


def drop_matching(df: DataFrame, path: str | None = None, pattern: str = URL_PATTERN) -> DataFrame:
    """Sweep one object: delete its fields whose name matches ``pattern``.
    ``path`` is a dotted path to the object, or ``None`` for the top level."""
    root = Rule()
    node = root
    if path:
        for part in path.split("."):
            node = node.child(part)
    node.sweep = pattern
    return apply_rule(df, root)


def prune_elements(df: DataFrame, path: str, names=(), pattern: str | None = None) -> DataFrame:
    """Delete ``names`` (and fields matching ``pattern``) from every element of
    the array of objects at ``path``, keeping order, length and null elements."""
    root = Rule()
    node = root
    for part in path.split("."):
        node = node.child(part)
    node.names = tuple(names)
    node.sweep = pattern
    return apply_rule(df, root)
