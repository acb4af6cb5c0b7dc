"""Decoding of the registry's coded columns.

Older files contain labels and newer ones codes, both with inconsistent whitespace. Decoding takes two
steps. ``standardize`` maps equivalent values to one short canonical code, which is enough for
deduplication and keeps its shuffle small. ``label`` then maps the canonical code to its label.
Codes that are never persisted can use an even smaller encoding; see ``compact``.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from vitalake.functions.sql import (
    Sql,
    identifier,
    null_unless,
    let,
    literal,
    bucketed_map_lookup,
)
from vitalake.functions.text import (
    is_squeezed,
    has_irregular_whitespace,
    nullify_sentinels,
    squeeze,
)
from vitalake.operators.relational import with_columns, project
from vitalake.operators.sizing import prepare_lookup, is_small, materialize
from vitalake.staging.dictionaries import parse_block_dictionary


class CodedColumn(NamedTuple):
    staged_name: str
    block: str


# Maps each coded source column to its staged name and the dictionary block that defines its codes.
CODED_COLUMNS = {
    "depreg": CodedColumn("dep_registro", "Departamento de registro"),
    "mupreg": CodedColumn("mun_registro", "Municipio de registro"),
    "mesreg": CodedColumn("mes_registro", "Mes de registro"),
    "depocu": CodedColumn("dep_ocurrencia", "Departamento de ocurrencia"),
    "mupocu": CodedColumn("mun_ocurrencia", "Municipio de ocurrencia"),
    "sexo": CodedColumn("sexo", "Sexo del difunto(a)"),
    "mesocu": CodedColumn("mes_ocurrencia", "Mes de ocurrencia"),
    "perdif": CodedColumn("periodo_edad", "Periodo de edad del difunto(a)"),
    "ecidif": CodedColumn("estado_civil", "Estado civil del difunto(a)"),
    "escodif": CodedColumn("escolaridad", "Escolaridad del difunto(a)"),
    "ciuodif": CodedColumn("ocupacion", "Ocupación (Subgrupos CIUO-08) del difunto(a)"),
    "nacdif": CodedColumn("nacionalidad", "Nacionalidad del difunto(a)"),
    "predif": CodedColumn("pais_residencia", "Pais de residencia del difunto(a)"),
    "dredif": CodedColumn(
        "dep_residencia", "Departamento de residencia del difunto(a)"
    ),
    "mredif": CodedColumn("mun_residencia", "Municipio de residencia del difunto(a)"),
    "asist": CodedColumn("asistencia_medica", "Asistencia recibida"),
    "ocur": CodedColumn("tipo_ocurrencia", "Sitio de ocurrencia"),
}
UNKNOWN_MARKERS = ("Ignorado", "Desconocido", "No Especificado")
MAX_INLINE_ENTRIES = 20_000
LINE_BREAK = literal("\n")

# Label indices for an unknown value, a value not listed in its block, and a block's first label.
_UNKNOWN, _UNLISTED, _FIRST_LABEL = range(3)
_BITS_PER_WORD = 63
_MAX_PRECOMPUTED_LABELS = 32


class Codebook(Protocol):
    """Decodes the columns in ``CODED_COLUMNS``. ``columns`` names the columns holding the canonical codes."""

    columns: tuple[str, ...] = tuple(CODED_COLUMNS)

    def standardize(self, deaths_df: DataFrame) -> DataFrame:
        """Replace each coded value with its canonical code: a single-line string, empty if unknown."""

    def label(self, column: str) -> Sql:
        """Decode a standardized column to its label. Unlisted values pass through; unknown ones become null."""

    def from_label(self, column: str, transform: Callable[[Sql], Sql]) -> Sql:
        """Apply ``transform`` to the label of a standardized column."""
        return transform(self.label(column))

    def compact(self) -> "Codebook":
        """Return a codebook with the same labels. Its encoding is instance-specific and must not be persisted."""
        return self


class InlineCodebook(Codebook):
    """Codebook for a small dictionary, inlined as literals in the query plan.

    Nearly all raw values match directly, so whitespace is only normalized on a lookup miss.
    """

    def __init__(self, entries: Iterable[tuple[str, str, str]]) -> None:
        labels_by_block: dict[str, dict[str, str]] = {
            spec.block: {} for spec in CODED_COLUMNS.values()
        }
        for variable, code, label in sorted(entries):
            if variable in labels_by_block and is_squeezed(code):
                labels_by_block[variable][code] = label
        self._labels = {
            column: labels_by_block[spec.block]
            for column, spec in CODED_COLUMNS.items()
        }

    def standardize(self, deaths_df: DataFrame) -> DataFrame:
        return with_columns(
            deaths_df, **{column: self._standard(column) for column in CODED_COLUMNS}
        )

    def label(self, column: str) -> Sql:
        return f"coalesce({bucketed_map_lookup(column, self._labels[column])}, nullif({column}, ''))"

    def compact(self) -> Codebook:
        code_maps = {
            column: self._spellings(labels) for column, labels in self._labels.items()
        }
        return BitPackedCodebook(self._labels, code_maps)

    def _standard(self, column: str) -> Sql:
        code_map = self._spellings(self._labels[column])
        raw_match = bucketed_map_lookup(f"coalesce({column}, '')", code_map)
        clean_match = let(
            "text",
            squeeze(column),
            lambda text: f"coalesce({bucketed_map_lookup(text, code_map)}, {text})",
        )
        return f"coalesce({raw_match}, {clean_match})"

    @staticmethod
    def _spellings(labels: Mapping[str, str]) -> dict[str, str]:
        """Map every listed code, label and unknown marker to its canonical code."""
        code_by_label = {label: code for code, label in labels.items()}
        code_by_label |= dict.fromkeys(("", *UNKNOWN_MARKERS), "")
        code_map = {code: code_by_label[label] for code, label in labels.items()}
        for label in filter(is_squeezed, code_by_label):
            code_map.setdefault(label, code_by_label[label])
        return code_map


class BitPackedCodebook(Codebook):
    """Codebook for a small dictionary that encodes values as label indices, bit-packed into bigints.

    Decoding is an array lookup by index, with no string splitting, hashing or comparison. Only unlisted
    values remain strings, one per line in ``codes``; the ``unlisted`` bitmask flags their columns.
    """

    def __init__(
        self,
        labels: Mapping[str, Mapping[str, str]],
        code_maps: Mapping[str, Mapping[str, str]],
    ) -> None:
        self._labels: dict[str, list[str]] = {}
        self._numbers: dict[str, dict[str, str]] = {}
        self._unpacked: dict[str, Sql] = {}
        self._words: dict[str, list[Sql]] = {}
        word = shift = 0
        for column in CODED_COLUMNS:
            codes = sorted(set(code_maps[column].values()) - {""})
            index_by_code = {"": _UNKNOWN} | {
                code: index for index, code in enumerate(codes, _FIRST_LABEL)
            }
            self._labels[column] = [labels[column][code] for code in codes]
            self._numbers[column] = {
                text: str(index_by_code[code])
                for text, code in code_maps[column].items()
            }
            bit_width = max(_UNLISTED, *index_by_code.values()).bit_length()
            if shift + bit_width > _BITS_PER_WORD:
                word, shift = word + 1, 0
            self._words.setdefault(f"numbers_{word}", []).append(
                f"shiftleft(bigint({column}_number), {shift})"
            )
            self._unpacked[column] = (
                f"int(shiftright(numbers_{word}, {shift}) & {2**bit_width - 1})"
            )
            shift += bit_width
        self.columns = (*self._words, "unlisted", "codes")

    def standardize(self, deaths_df: DataFrame) -> DataFrame:
        indexed_df = with_columns(
            deaths_df,
            **{f"{column}_number": self._number(column) for column in CODED_COLUMNS},
        )
        is_unlisted = {
            column: f"{column}_number = {_UNLISTED}" for column in CODED_COLUMNS
        }
        bitmask = " | ".join(
            f"shiftleft(int({flag}), {bit})"
            for bit, flag in enumerate(is_unlisted.values())
        )
        lines = ", ".join(
            null_unless(self._squeezed(column), flag)
            for column, flag in is_unlisted.items()
        )
        words = {
            word: " | ".join(bit_fields) for word, bit_fields in self._words.items()
        }
        other_columns = [
            identifier(column)
            for column in deaths_df.columns
            if column not in CODED_COLUMNS
        ]
        return project(
            indexed_df,
            *other_columns,
            **words,
            unlisted=bitmask,
            codes=f"concat_ws({LINE_BREAK}, {lines})",
        )

    def label(self, column: str) -> Sql:
        line_number = (
            f"bit_count(unlisted & {2 ** list(CODED_COLUMNS).index(column) - 1}) + 1"
        )
        unlisted_value = f"substring_index(substring_index(codes, {LINE_BREAK}, {line_number}), {LINE_BREAK}, -1)"
        return self._by_number(
            column, map(literal, self._labels[column]), unlisted_value
        )

    def from_label(self, column: str, transform: Callable[[Sql], Sql]) -> Sql:
        """Apply ``transform`` to the label. For small blocks, Spark evaluates it per label instead of per row."""
        per_row_expr = transform(self.label(column))
        if len(self._labels[column]) > _MAX_PRECOMPUTED_LABELS:
            return per_row_expr
        lookup_expr = self._by_number(
            column,
            (transform(literal(label)) for label in self._labels[column]),
            "NULL",
        )
        return f"coalesce({lookup_expr}, {per_row_expr})"

    def _by_number(
        self, column: str, listed_values: Iterable[Sql], unlisted_value: Sql
    ) -> Sql:
        index = self._unpacked[column]
        values = ", ".join(["NULL"] * _FIRST_LABEL + list(listed_values))
        return f"if({index} = {_UNLISTED}, {unlisted_value}, get(array({values}), {index}))"

    def _number(self, column: str) -> Sql:
        raw_match = bucketed_map_lookup(
            f"coalesce({column}, '')", self._numbers[column], "int"
        )
        clean_match = let(
            "text",
            squeeze(column),
            lambda text: bucketed_map_lookup(text, self._numbers[column], "int"),
        )
        needs_cleaning = (
            f"{column} <> trim({column}) OR {has_irregular_whitespace(column)}"
        )
        return f"coalesce({raw_match}, {null_unless(clean_match, needs_cleaning)}, {_UNLISTED})"

    @staticmethod
    def _squeezed(column: str) -> Sql:
        """Normalize whitespace. The lambda also stops codegen fusing all columns into a method too large to compile."""
        return f"if({has_irregular_whitespace(column)}, {let('text', column, squeeze)}, trim({column}))"


class JoinedCodebook(Codebook):
    """Codebook for a dictionary of any size, using one join per column. Canonical codes are hex-encoded labels."""

    def __init__(self, entries_df: DataFrame) -> None:
        self._entries = materialize(entries_df)

    def standardize(self, deaths_df: DataFrame) -> DataFrame:
        joined_df = with_columns(
            deaths_df, **{column: squeeze(column) for column in CODED_COLUMNS}
        )
        code_exprs = {}
        for column, spec in CODED_COLUMNS.items():
            block_df = self._entries.filter(f"variable = {literal(spec.block)}")
            labels_df = project(
                block_df, **{column: "codigo", f"{column}_label": "etiqueta"}
            )
            joined_df = joined_df.join(prepare_lookup(labels_df), column, "left")
            label_expr = nullify_sentinels(
                f"coalesce({column}_label, {column})", UNKNOWN_MARKERS
            )
            code_exprs[column] = f"coalesce(hex({label_expr}), '')"
        return with_columns(joined_df, **code_exprs).selectExpr(*deaths_df.columns)

    def label(self, column: str) -> Sql:
        return f"nullif(string(unhex({column})), '')"


def load_codebook(
    dictionary_lines_df: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> Codebook:
    """Return an inline codebook if the dictionary is small, otherwise a join-based one."""
    entries_df = parse_block_dictionary(dictionary_lines_df)
    if is_small(dictionary_lines_df):
        rows = entries_df.take(max_inline + 1)
        if len(rows) <= max_inline:
            return InlineCodebook(rows)
    return JoinedCodebook(entries_df)
