"""Declarative JSON schemas that generate Spark SQL expressions for validation and normalization.

A document is cast once from variant to ``sql_type``, whose leaves stay variants. The cast turns a container of the
wrong type into null, and ``fits`` and ``rewritten`` then operate on the typed value. ``from_json`` is not a
substitute: it accepts a number as a string and cannot preserve objects with an unknown schema.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from skyledger.functions import json_values as js
from skyledger.functions.sql import quote_literals

Rename = Callable[[str], str]


class JsonSchema(ABC):
    sql_type = "variant"

    @abstractmethod
    def fits(self, value: str) -> str:
        """Check whether a value of ``sql_type`` conforms to this schema. The result is never null."""

    def rewritten(self, value: str, rename: Rename) -> str:
        """Normalize a valid value: rename declared keys, drop unknown keys and cast numeric strings to numbers."""
        return value

    def unknown_keys(self, variant: str, path: str, prefix: str) -> list[str]:
        """Return array expressions listing the undeclared keys at ``path``, with ``prefix`` prepended to each key."""
        return []


class Text(JsonSchema):
    def fits(self, value):
        return js.is_string(value)

    def rewritten(self, value, rename):
        return f"try_cast({value} AS STRING)"


class OptionalText(Text):
    def fits(self, value):
        return f"({js.is_missing(value)} OR {js.is_string(value)})"


class Number(JsonSchema):
    def fits(self, value):
        return js.is_number(value)

    def rewritten(self, value, rename):
        return f"try_cast({value} AS DOUBLE)"


class AnyObject(JsonSchema):
    """An object whose contents are passed through without validation."""

    sql_type = "map<string,variant>"

    def fits(self, value):
        return f"({value} IS NOT NULL)"


class ListOf(JsonSchema):
    def __init__(self, element: JsonSchema):
        self.element = element
        self.sql_type = f"array<{element.sql_type}>"

    def fits(self, value):
        return f"coalesce(forall({value}, item -> {self.element.fits('item')}), false)"

    def rewritten(self, value, rename):
        element_expr = self.element.rewritten("item", rename)
        return (
            value
            if element_expr == "item"
            else f"transform({value}, item -> {element_expr})"
        )

    def unknown_keys(self, variant, path, prefix):
        return _unknown_keys_in_items(
            js.get(variant, path, "array<variant>"),
            self.element,
            f"concat({prefix}, '[]')",
        )


class Record(JsonSchema):
    """An object with declared keys. Extra keys pass validation but are reported by ``unknown_keys``."""

    def __init__(self, **fields: JsonSchema):
        self.fields = fields
        self.sql_type = f"struct<{','.join(f'`{key}`:{schema.sql_type}' for key, schema in fields.items())}>"

    def fits(self, value):
        return f"({' AND '.join([f'{value} IS NOT NULL', *self._field_checks(value).values()])})"

    def misfit_keys(self, value: str) -> str:
        """Return a sorted array of declared keys that are required but missing, or fail validation at any depth."""
        invalid_keys = (
            f"IF({check}, NULL, '{key}')"
            for key, check in sorted(self._field_checks(value).items())
        )
        return f"filter(array({', '.join(invalid_keys)}), flag -> flag IS NOT NULL)"

    def rewritten(self, value, rename):
        field_exprs = (
            f"'{rename(key)}', {schema.rewritten(f'{value}.`{key}`', rename)}"
            for key, schema in self.fields.items()
        )
        return f"named_struct({', '.join(field_exprs)})"

    def unknown_keys(self, variant, path, prefix):
        key_exprs = [_undeclared_keys(variant, path, prefix, self.fields)]
        for key, schema in self.fields.items():
            key_exprs += schema.unknown_keys(
                variant, f"{path}.{key}", f"concat_ws('.', {prefix}, '{key}')"
            )
        return key_exprs

    def _field_checks(self, value: str) -> dict[str, str]:
        return {
            key: schema.fits(f"{value}.`{key}`") for key, schema in self.fields.items()
        }


class FixedKeyMap(JsonSchema):
    """An object whose declared keys share one value schema and are never renamed.

    Reading it as a map keeps the expression small: 12 metrics across 5 regions need two loops instead of 60 checks.
    """

    def __init__(self, keys: Sequence[str], value: JsonSchema):
        self.keys = keys
        self.value = value
        self.sql_type = f"map<string,{value.sql_type}>"

    def fits(self, value):
        members = f"transform(array({quote_literals(self.keys)}), name -> try_element_at({value}, name))"
        return f"forall({members}, member -> {self.value.fits('member')})"

    def rewritten(self, value, rename):
        declared_entries = f"map_filter({value}, (name, member) -> name IN ({quote_literals(self.keys)}))"
        return f"transform_values({declared_entries}, (name, member) -> {self.value.rewritten('member', rename)})"

    def unknown_keys(self, variant, path, prefix):
        return Record(**dict.fromkeys(self.keys, self.value)).unknown_keys(
            variant, path, prefix
        )


class TextOrListMap(JsonSchema):
    """An object with arbitrary keys, where each value is a string or an array with the given element schema."""

    sql_type = "map<string,variant>"

    def __init__(self, element: JsonSchema):
        self.list = ListOf(element)

    def fits(self, value):
        check = f"{self.list.fits(self._as_list('member'))} OR {js.is_string('member')}"
        return f"coalesce(forall(map_values({value}), member -> {check}), false)"

    def rewritten(self, value, rename):
        list_expr = (
            f"to_variant_object({self.list.rewritten(self._as_list('member'), rename)})"
        )
        return f"transform_values({value}, (name, member) -> coalesce({list_expr}, member))"

    def unknown_keys(self, variant, path, prefix):
        entries = f"map_entries({js.get(variant, path, self.sql_type)})"
        key_exprs = self.list.unknown_keys(
            "member.value", "$", f"concat_ws('.', {prefix}, member.key)"
        )
        return [
            f"flatten(transform({entries}, member -> coalesce({expr}, array())))"
            for expr in key_exprs
        ]

    def _as_list(self, variant: str) -> str:
        return js.get(variant, "$", self.list.sql_type)


def _undeclared_keys(variant: str, path: str, prefix: str, declared_keys) -> str:
    extra_keys = f"array_except({js.keys(variant, path)}, array({quote_literals(declared_keys)}))"
    return f"transform({extra_keys}, name -> concat_ws('.', {prefix}, name))"


def _unknown_keys_in_items(items: str, schema: JsonSchema, prefix: str) -> list[str]:
    key_exprs = schema.unknown_keys("item", "$", prefix)
    return (
        [f"flatten(transform({items}, item -> concat({', '.join(key_exprs)})))"]
        if key_exprs
        else []
    )
