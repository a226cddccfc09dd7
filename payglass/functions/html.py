"""Pick elements, attributes and texts out of saved pages without leaving the JVM.

All repetitions in the patterns are possessive or lazy, so long pages neither backtrack nor overflow
the stack.
"""

from __future__ import annotations

import re
from functools import cache
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_remove,
    call_function,
    expr,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    transform,
    when,
)

from payglass.functions.arrays import let
from payglass.functions.text import (
    extract_first_match,
    extract_all_matches,
    strip,
    split_words,
)

_NAME_END_PATTERN = r"(?=[\s/>])"
_TAG_REST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_TAG_PATTERN = rf"</?[a-zA-Z]{_TAG_REST_PATTERN}"
_ATTRIBUTE_PATTERN = r"""[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_NON_CONTENT_PATTERN = (
    rf"(?is)<!--.*?(?:-->|\z)|<(script|style){_NAME_END_PATTERN}.*?(?:</\1\s*>|\z)"
)

# A name without its semicolon is no reference before "=", where it is more likely a URL's parameter.
_CHAR_REFERENCE_PATTERN = r"&(?:#[0-9]++;?|#[xX]\p{XDigit}++;?|\p{Alnum}++(?:;|(?!=)))"


def _element_pattern(name: str) -> str:
    """A start tag and its content, which ends at the next tag of the same name."""
    return rf"<{name}{_NAME_END_PATTERN}{_TAG_REST_PATTERN}(?:[^<]++|(?!</?{name}{_NAME_END_PATTERN})(?:{_TAG_PATTERN}|<))*+"


def _attribute_value_pattern(name: str) -> str:
    """A start tag up to the value of attribute ``name``, which is group 1."""
    wanted = rf"{re.escape(name)}(?=[\s/>=])"
    value = (
        r"""\s*+(?:=\s*+["']?+)?+((?<=")[^"]*+|(?<=')[^']*+|(?<==\s{0,9})[^\s>]*+|)"""
    )
    return (
        rf"<[a-z][^\s/>]*+(?:[\s/]++|(?!{wanted}){_ATTRIBUTE_PATTERN})*+{wanted}{value}"
    )


@cache
def _legacy_entity_pattern() -> str:
    """A name that needs no semicolon, as group 1, unless it only begins a longer name that has one."""
    old = sorted(
        (name for name in html5 if not name.endswith(";")), key=len, reverse=True
    )
    longer = [
        name
        for name in html5
        if name.startswith(tuple(old)) and name.removesuffix(";") not in old
    ]
    return f"&(?!{'|'.join(longer)})({'|'.join(old)});?"


@cache
def _build_decoder_sql() -> str:
    """SQL for the function that decodes a text. It cuts the text up first, so nothing is decoded twice."""
    # The table is searched from its end, where the names of HTML 4, which pages use most, are put.
    names = sorted(html5, key=lambda name: name.removesuffix(";") in name2codepoint)
    table = (
        "".join(f"\1&{name}\2{html5[name]}" for name in names)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    # An unknown name finds nothing, which leaves what stands before the table: the piece itself.
    named = f"substring_index(substring_index(piece || '{table}', '\1' || piece || '\2', -1), '\1', 1)"
    # Numbers from 128 to 159 stand for the characters of Windows-1252.
    windows = "".join(
        bytes([code]).decode("cp1252", "ignore") or chr(code)
        for code in range(128, 160)
    )
    digits = r"left(regexp_extract(piece, r'#[xX]?0*(\p{XDigit}+)'), 8)"
    number = f"bigint(conv({digits}, if(piece ILIKE '&#x%', 16, 10), 10))"
    character = f"""CASE
        WHEN code BETWEEN 128 AND 159 THEN substr('{windows}', code - 127, 1)
        WHEN code = 0 OR code BETWEEN 55296 AND 57343 OR code > 1114111 THEN '\N{REPLACEMENT CHARACTER}'
        ELSE decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32')
    END"""
    decoded = f"""CASE
        WHEN piece NOT RLIKE r'\\A{_CHAR_REFERENCE_PATTERN}\\z' THEN piece
        WHEN piece LIKE '&#%' THEN transform(array({number}), code -> {character})[0]
        ELSE {named}
    END"""
    pieces = f"regexp_extract_all(text, r'{_CHAR_REFERENCE_PATTERN}|&[^&]*+|[^&]++', 0)"
    return f"text -> if(contains(text, '&'), array_join(transform({pieces}, piece -> {decoded}), ''), text)"


def unescape_all(texts: Column) -> Column:
    """``unescape`` of each text in an array. The decoder is large, so a plan gains from holding it only once."""
    return call_function("transform", texts, expr(_build_decoder_sql()))


def unescape(text: Column) -> Column:
    """The text with its HTML5 character references decoded."""
    return get(unescape_all(array(text)), 0)


def strip_non_content(page: Column) -> Column:
    """A page without its comments, scripts and styles. The other functions expect this."""
    return regexp_replace(page, _NON_CONTENT_PATTERN, "")


def extract_elements(markup: Column, name: str) -> Column:
    """The markup of each element ``name``, in page order, for elements that do not nest in themselves."""
    return array_remove(
        extract_all_matches(markup, rf"(?i)({_element_pattern(name)})|{_TAG_PATTERN}"),
        "",
    )


def contains_element(element: Column, name: str) -> Column:
    """Whether the markup has an element ``name``."""
    return element.rlike(rf"(?i)<{name}{_NAME_END_PATTERN}")


def get_attribute(element: Column, name: str) -> Column:
    """The value of an attribute of the element itself; empty if it has no value and null if absent."""
    return unescape(get_raw_attribute(element, name))


def text_of(element: Column) -> Column:
    """All text inside an element, without tags and outer white space."""
    return strip(unescape(extract_raw_text(element)))


def get_raw_attribute(element: Column, name: str) -> Column:
    """``attribute`` as written."""
    return extract_first_match(element, rf"(?i)\A{_attribute_value_pattern(name)}")


def extract_raw_attributes(element: Column, name: str) -> Column:
    """The values, as written, of an attribute on the element and on all elements inside it."""
    return extract_all_matches(element, rf"(?i){_attribute_value_pattern(name)}")


def extract_raw_text(element: Column) -> Column:
    """All text inside an element, without tags and not yet decoded.

    In text, unlike in attributes, the longest known name after an ``&`` is a reference whatever follows it. Such names
    get their semicolon here.
    """
    return regexp_replace(
        regexp_replace(element, _TAG_PATTERN, ""), _legacy_entity_pattern(), "&$1;"
    )


def first_within_class(markup: Column, class_name: str, name: str) -> Column:
    """For each element of class ``class_name`` that holds an element ``name``, the first such element."""
    up_to_inner = rf"<[a-z](?=[^<]*?{re.escape(class_name)}).*?{_element_pattern(name)}"
    stretches = array_remove(
        extract_all_matches(markup, rf"(?is)(?=({up_to_inner}))?{_TAG_PATTERN}"), ""
    )
    enclosing = F.filter(
        stretches,
        lambda stretch: array_contains(
            split_words(get_attribute(stretch, "class")), class_name
        )
        & _is_unclosed(stretch),
    )
    return transform(
        enclosing,
        lambda stretch: extract_first_match(
            stretch, rf"(?i)(?!\A){_element_pattern(name)}", 0
        ),
    )


def _is_unclosed(markup: Column) -> Column:
    """Whether the element that the markup starts with is still open at the markup's end."""
    tags = extract_all_matches(
        lower(markup), rf"<(/?[a-z][^\s/>]*+){_TAG_REST_PATTERN}"
    )
    depth = aggregate(
        let(tags, _filter_same_name_tags),
        lit(1),
        lambda level, tag: when(level == 0, 0)
        .when(tag.startswith("/"), level - 1)
        .otherwise(level + 1),
    )
    return depth > 0


def _filter_same_name_tags(tags: Column) -> Column:
    """The later start and end tags that have the name of the first tag."""
    return F.filter(
        tags, lambda tag, at: (at > 0) & (replace(tag, lit("/")) == get(tags, 0))
    )
