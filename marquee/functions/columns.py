"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def roi(budget: str | Column = "budget", revenue: str | Column = "revenue") -> Column:
    """(revenue - budget) / budget in double; NULL when budget <= 0 or either is NULL.

    A budget of 0 means "unknown", so its ROI is NULL rather than infinite.
    """
    b, r = col_of(budget), col_of(revenue)
    return F.when((b > 0) & r.isNotNull(),
                  (r.cast("double") - b.cast("double")) / b.cast("double"))


def is_profitable(roi_col: str | Column = "roi", threshold: float = 0.0,
                  inclusive: bool = False) -> Column:
    """1 when ROI beats the threshold (or reaches it when inclusive), else 0; NULL ROI is 0."""
    r = col_of(roi_col)
    hit = r >= F.lit(threshold) if inclusive else r > F.lit(threshold)
    return F.when(hit, 1).otherwise(0).cast("int")


def is_one_json_value(text: str | Column) -> Column:
    """Whether the whole text is one JSON value.

    Parsers stop after the first value and ignore what follows. Between
    brackets, one value gives a list of one, and of two with another behind it;
    a text that closes the bracket itself fails the second test.
    """
    text = col_of(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2), F.lit(False))


def production_countries(json_col: str | Column = "production_countries") -> Column:
    """The listed countries as ``array<struct<name>>``, NULL unless the text is one JSON array."""
    text = col_of(json_col)
    return F.when(text.rlike(r"^\s*\[") & is_one_json_value(text), F.from_json(text, "array<struct<name:string>>"))


def known_main_country(json_col: str | Column = "production_countries") -> Column:
    """Name of the first production country, NULL when absent or unreadable."""
    return F.get(production_countries(json_col), 0).getField("name")


def main_country(json_col: str | Column = "production_countries") -> Column:
    """Name of the first production country, 'Unknown' when absent or unreadable."""
    return F.coalesce(known_main_country(json_col), F.lit("Unknown"))


# Character classes spelled out so that letters, digits and white space are
# the Unicode ones, not just ASCII.
_URL = r"(?U)(http|www)\S+"
_TAG = r"<[^>]+>"
_NON_WORD = r"(?U)[^\p{L}\p{N}_\s]"
_SPACES = r"(?U)\s+"


def clean_text(c: str | Column, min_word_length: int = 2, tag_list: bool = False,
               remove_numbers: bool = False) -> Column:
    """Normalise free text: lower case, no links, tags or punctuation, one space
    between words, and no words shorter than ``min_word_length``.

    With ``remove_numbers`` every digit, of any script, is deleted.
    With ``tag_list`` the pipes and commas of a tag list first become spaces.
    Cleaning is idempotent.
    """
    x = F.coalesce(col_of(c), F.lit(""))
    if tag_list:
        x = F.translate(x, "|,", "  ")
    x = F.lower(x)
    x = F.regexp_replace(x, _URL, "")
    x = F.regexp_replace(x, _TAG, "")
    if remove_numbers:
        x = F.regexp_replace(x, r"\p{Nd}", "")
    x = F.regexp_replace(x, _NON_WORD, " ")
    x = F.trim(F.regexp_replace(x, _SPACES, " "))
    words = F.filter(F.split(x, " "), lambda w: F.length(w) >= min_word_length)
    return F.array_join(words, " ")


def cosine(a: str | Column, b: str | Column) -> Column:
    """Cosine similarity of two float arrays in double; 0 when either is all zeros."""
    a, b = col_of(a), col_of(b)
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0), lambda acc, v: acc + v)
    return F.coalesce(F.try_divide(dot, norm(a) * norm(b)), F.lit(0.0))


def norm(a: str | Column) -> Column:
    a = col_of(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double")))


def dot(a: str | Column, b: str | Column) -> Column:
    a, b = col_of(a), col_of(b)
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)
