"""Column expressions for decoding, splitting and normalising text."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    decode,
    is_valid_utf8,
    length,
    lit,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    startswith,
    substr,
    substring,
    substring_index,
    translate,
    when,
)

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches one cell and its trailing ';'. Possessive quantifiers prevent backtracking, which keeps
# matching time linear on long lines.
_CELL_PATTERN = r'((?:[^;"]++|"[^"]*+"|")*+);'
_NO_QUOTED_SEPARATOR_PATTERN = r'\A(?:[^"]++|"[^";]*+")*+\z'


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8, falling back to Latin-1, and strip any byte-order mark."""
    has_bom = startswith(content, lit(BYTE_ORDER_MARK))
    body = when(has_bom, substr(content, lit(len(BYTE_ORDER_MARK) + 1))).otherwise(
        content
    )
    utf8_text = when(is_valid_utf8(content.cast("string")), body.cast("string"))
    return coalesce(utf8_text, decode(body, "ISO-8859-1"), lit(""))


def strip_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def strip_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def lower_letters(text: Column, letters: str = string.ascii_lowercase) -> Column:
    """Lowercase only the given ``letters``.

    This is enough for matching known keywords and, unlike ``lower``, avoids spending seconds
    loading Unicode case tables on each new executor.
    """
    return translate(text, letters.upper(), letters)


def split_cells(line: Column) -> Column:
    """Split a line into cells at each ';' outside double quotes, preserving the quotes."""
    quote_aware_cells = regexp_extract_all(
        concat(line, lit(";")), lit(_CELL_PATTERN), 1
    )
    return when(line.rlike(_NO_QUOTED_SEPARATOR_PATTERN), split(line, ";")).otherwise(
        quote_aware_cells
    )


def first_cell(line: Column) -> Column:
    """Return the first cell of :func:`split_cells` without splitting the whole line."""
    prefix = substring_index(line, ";", 1)
    quote_aware_cell = regexp_extract(concat(line, lit(";")), _CELL_PATTERN, 1)
    return when(prefix.rlike(_NO_QUOTED_SEPARATOR_PATTERN), prefix).otherwise(
        quote_aware_cell
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing double quotes and unescape doubled inner quotes."""
    inner = substring(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def name_key(name: Column) -> Column:
    """Normalise a name into a join key that ignores case, accents and punctuation.

    For example, 'Sao X (Sul)' becomes 'sao_x_sul', with or without accents.
    """

    # Spark has no built-in Unicode normalisation, so this step uses a pandas UDF.
    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFKD")

    ascii_name = lower_letters(regexp_replace(decompose(name), r"[^\x00-\x7f]+", ""))
    return btrim(regexp_replace(ascii_name, "[^a-z0-9]+", "_"), lit("_"))
