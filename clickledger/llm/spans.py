"""Column expressions for regex-based PII detection and text span replacement.

A span is a struct of ``start``, ``order``, ``end``, ``kind`` and ``value``. Offsets are zero-based
code point indices with exclusive ends. Spans sort by start, then by kind in ``SPAN_KINDS`` order.
The patterns are possessive and start only where a leftmost match can, so they run in linear time
and constant stack space regardless of text length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.llm.expressions import let, scan_array

SPAN_KINDS = ("email", "ip", "card", "phone", "name", "term")
SPANS_SCHEMA = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = (
    rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD = "[0-9](?:[ -]?+[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def passes_luhn(digits: Column) -> Column:
        weighted_digits = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), apply_luhn_weight
        )
        checksum = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
        return F.length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def find_spans(
    text: Column,
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    needs: str = "",
) -> Column:
    """Return spans for the leftmost non-overlapping ``pattern`` matches that satisfy ``is_valid``.

    Texts that do not contain the substring ``needs`` are skipped.
    """

    def locate_matches(matches: Column) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            return F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(SPAN_KINDS.index(kind)).alias("order"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                match.alias("value"),
            )

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = let(
            offset_deltas,
            lambda deltas: scan_array(deltas, F.lit(0), lambda acc, x: acc + x),
        )
        spans = F.zip_with(matches, F.slice(ends, 2, F.size(matches)), build_span)
        return F.when(
            F.exists(matches, is_valid), F.filter(spans, lambda s: is_valid(s["value"]))
        )

    valid_spans = let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
    return F.coalesce(
        F.when(text.contains(needs), valid_spans), F.array().cast(SPANS_SCHEMA)
    )


def find_pii_spans(text: Column) -> Column:
    """Find email and IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Spans of different kinds may overlap. Matches that fail validation are dropped, not rescanned.
    """
    spans_by_kind = [
        find_spans(text, "email", _EMAIL, lambda _: F.lit(True), needs="@"),
        find_spans(
            text, "ip", _IP, lambda ip: ip.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
        ),
        find_spans(text, "card", _CARD, _is_card),
        find_spans(
            text,
            "phone",
            _PHONE,
            lambda p: F.length(_extract_digits(p)).between(10, 15),
            "+",
        ),
    ]
    return F.sort_array(F.concat(*spans_by_kind))


def with_excerpts(
    text: Column, body: Callable[[Callable[..., Column]], Column]
) -> Column:
    """Call ``body`` with a function that slices ``text`` by start and end offset.

    ``substring`` rescans a UTF-8 string from the start on every call, so slice UTF-32 instead.
    """

    def make_slicer(utf32_bytes: Column) -> Callable[..., Column]:
        def slice_text(start: Column, end: Column | None = None) -> Column:
            length = (
                F.length(utf32_bytes)
                if end is None
                else 4 * F.greatest(end - start, F.lit(0))
            )
            # Prepend a space so that a leading U+FEFF is not decoded as a byte order mark.
            space = F.lit(" ".encode("utf-32-be"))
            padded = F.concat(space, F.substring(utf32_bytes, 4 * start + 1, length))
            return F.substr(F.decode(padded, "UTF-32"), F.lit(2))

        return slice_text

    return let(
        F.encode(text, "UTF-32"), lambda utf32_bytes: body(make_slicer(utf32_bytes))
    )


def replace_spans(
    text: Column, spans: Column, get_replacement: Callable[[Column], Column]
) -> Column:
    """Replace the sorted ``spans`` in ``text``, skipping any contained in an earlier span."""

    def rewrite_text(slice_text: Callable[..., Column], max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[index], span["start"]), get_replacement(span)
            )
            return F.when(span["end"] > max_ends[index], segment)

        suffix = slice_text(F.element_at(max_ends, -1))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    max_ends = scan_array(
        spans, F.lit(0), lambda acc, span: F.greatest(acc, span["end"])
    )
    replaced = with_excerpts(
        text, lambda slicer: let(max_ends, lambda ends: rewrite_text(slicer, ends))
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
