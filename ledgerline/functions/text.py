"""Byte and text checks used on file headers and unreadable lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field with the comma before it: a double-quoted run (quotes
# doubled inside) or plain text up to the next comma. Records are matched
# with a comma put in front, so every match consumes its own separator and
# empty fields (leading, repeated or trailing commas) are kept. Possessive
# repeats keep the matcher's stack flat for fields of any length.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'

_CSV_VALUE = r',("[^"]*+(?:""[^"]*+)*+(?:"|$)|[^,]*)'


def is_utf8(b: Column) -> Column:
    """True when binary data is valid UTF-8 (NULL stays NULL)."""
    return F.is_valid_utf8(b.cast("string"))


def strip_bom_and_cr(text: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(text, r"^\x{FEFF}", "")
    return F.regexp_replace(no_bom, r"\r\z", "")


def csv_fields(text: Column) -> Column:
    """Split one CSV record into its fields: comma separated, double-quote
    quoting with doubled quotes as escapes, spaces kept as written."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.greatest(F.length(f) - 2, F.lit(0))), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def csv_values(line: Column) -> Column:
    """The fields of a data line: NULL where a field is empty, empty text where
    it is a pair of quotes. A quote left open reaches to the end of the line."""
    plain = F.transform(F.split(line, ",", -1), lambda f: F.nullif(f, F.lit("")))
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_VALUE), 1)
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    quoted = F.transform(raw, lambda f: F.when(f.rlike(r'(?s)^".*"$'), inner(f)).otherwise(F.nullif(f, F.lit(""))))
    return F.when(line.contains('"'), quoted).otherwise(plain)
