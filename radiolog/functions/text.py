"""Text formats of the exports: title case, CSV fields and lines, JSON objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters and digits of any script, and runs of everything else.
_RUNS = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"

# Timestamps in JSON output: UTC, millisecond precision, "Z" suffix.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP, "timeZone": "UTC"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(text) -> Column:
    """Upper-case the first character of each maximal run of letters and digits and
    lower-case the rest, leaving other characters alone: ``mary-ann`` gives
    ``Mary-Ann`` and ``coeur d'alene`` gives ``Coeur D'Alene``. Null stays null.

    Spark's ``initcap`` only starts words after spaces, so it is not used.
    """
    runs = F.regexp_extract_all(_col(text), F.lit(_RUNS), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^[\p{L}\p{N}]"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_col(text).isNotNull(), F.array_join(fixed, ""))


def csv_field(value) -> Column:
    """One CSV field: null as nothing; text quoted when empty or holding a comma,
    double quote, CR or LF, with inner quotes doubled; other text bare."""
    v = _col(value).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(v.isNull(), F.lit(""))
        .when((v == "") | v.rlike('[,"\r\n]'), quoted)
        .otherwise(v)
    )


def csv_line(*values) -> Column:
    """A CSV record from columns, without its line end."""
    return F.concat_ws(",", *[csv_field(v) for v in values])


def json_object(*cols) -> Column:
    """A compact JSON object of the given columns, keys in order, nulls kept and
    timestamps as UTC ``YYYY-MM-DDTHH:MM:SS.mmmZ``."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)
