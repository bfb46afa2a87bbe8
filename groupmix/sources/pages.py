"""Extract anchors from HTML pages as rows.

Pages are tokenised in the JVM by possessive regular expressions, which never backtrack and tolerate
the unclosed tags and unquoted attributes of real sites. Only the short extracted values are sent to
Python, for entity decoding.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupmix.functions.text import decode_entities

_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE})*+"
_COMMENT = r"<!--.*?(?:-->|\z)"
_RAW_TEXT = "|".join(
    rf"<{tag}(?=[\s/>]){_REST_OF_TAG}.*?(?:</{tag}(?=[\s/>])[^>]*+>?|\z)"
    for tag in ("script", "style")
)
_MARKUP = rf"(?>{_COMMENT}|{_RAW_TEXT}|</?[a-z]{_REST_OF_TAG}>?|<[!?][^>]*+>?)"
_ANCHOR_START_TAG = rf"<a(?=[\s/>]){_REST_OF_TAG}>"

# Each match resumes after the previous one, skips other markup, then captures an anchor and its
# content.
_NEXT_ANCHOR = (
    rf"(?is)\G(?:[^<]++|(?!<a[\s/>])(?>{_MARKUP}|<))*+"
    rf"({_ANCHOR_START_TAG}(?:[^<]++|(?!</?a[\s/>])(?>{_MARKUP}|<))*+)"
)


def extract_anchors(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``html`` into one row per anchor, ignoring comments, scripts and styles.

    ``pos`` is the anchor's 1-based position in the page, ``href`` is null if absent, ``classes``
    lists its class tokens, and ``link_text`` includes the text of nested tags, untrimmed. With
    ``keep_empty``, a page without anchors produces one row in which these columns are null.
    """
    passthrough_cols = [name for name in pages.columns if name != "html"]
    matches = F.regexp_extract_all("html", F.lit(_NEXT_ANCHOR))
    explode = F.posexplode_outer if keep_empty else F.posexplode
    anchors = pages.select(
        *passthrough_cols, explode(matches).alias("_index", "_anchor")
    )
    raw_df = anchors.withColumns(
        {"_href": _extract_attribute("href"), "_class": _extract_attribute("class")}
    )
    return raw_df.select(
        *passthrough_cols,
        F.expr("_index + 1 AS pos"),
        decode_entities(_extract_attribute_value(F.expr("nullif(_href, '')"))).alias(
            "href"
        ),
        F.regexp_extract_all(
            decode_entities(_extract_attribute_value("_class")), F.lit(r"\S+"), 0
        ).alias("classes"),
        decode_entities(F.regexp_replace("_anchor", f"(?is){_MARKUP}", "")).alias(
            "link_text"
        ),
    )


def _extract_attribute(name: str) -> Column:
    """Return the raw text of the anchor's last ``name`` attribute, or an empty string if absent."""
    assignment = rf"(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
    target_attr = rf"{name}(?=[\s/>=]){assignment}"
    other_attr = rf"[^\s/>][^\s/>=]*+{assignment}"
    return F.regexp_extract(
        "_anchor", rf"(?i)\A<a(?:[\s/]++|({target_attr})|{other_attr})*+", 1
    )


def _extract_attribute_value(attribute: Column | str) -> Column:
    value_pattern = r"""(?s)\A[^=]*+(?:=\s*+(?:"(.*)"|'(.*)'|(.*)))?\z"""
    return F.regexp_replace(attribute, value_pattern, "$1$2$3")
