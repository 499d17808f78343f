"""Display text: labels, names, headlines and links built from ids and dates."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqdex.schema import CODED_PITCH_LABELS, PLAIN_PITCH_LABELS

HEADSHOT_PREFIX = "https://securea.mlb.com/mlb/images/players/head_shot/"
HEADSHOT_SUFFIX = ".jpg"
SEARCH_LINK_PARTS = (
    "https://baseballsavant.mlb.com/statcast_search?player_type=pitcher&game_date_gt=",
    "&game_date_lt=",
    "&pitchers_lookup%5B%5D=",
    "&batters_lookup%5B%5D=",
    "&hfInn=",
    "%7C&hfSea=",
    "%7C",
)
HEADLINE_DATE_FORMAT = "MMMM dd, yyyy"
EM_DASH = "—"


def _pitch_label_map() -> Column:
    labels = dict(PLAIN_PITCH_LABELS)
    labels.update({code: f"{name} ({code})" for code, name in CODED_PITCH_LABELS.items()})
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in labels.items()))


def label_pitch_type(code: Column) -> Column:
    """Display label of a pitch code, e.g. ``Slider (SL)``; other codes label themselves."""
    return F.coalesce(F.try_element_at(_pitch_label_map(), code), code)


def title_case(text: Column) -> Column:
    """Upper-case the first letter of each run of Unicode letters, lower-case the rest.

    Any non-letter (space, dot, apostrophe, hyphen, underscore, digit) ends a
    run, so ``t.j. o'dell`` becomes ``T.J. O'Dell``.  Null stays null.
    """
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def label_outcome(description: Column) -> Column:
    """``called_strike`` -> ``Called Strike``: title-case runs, then underscores to spaces."""
    return F.translate(title_case(description), "_", " ")


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, exactly as stored; null if either is null."""
    return F.concat(first, F.lit(" "), last)


def headshot_url(player_id: Column) -> Column:
    return F.concat(F.lit(HEADSHOT_PREFIX), player_id.cast("string"), F.lit(HEADSHOT_SUFFIX))


def search_link(game_date: Column, pitcher: Column, batter: Column, inning: Column) -> Column:
    """Pitch-search link for one at-bat; null if any part is null."""
    day = F.date_format(game_date, "yyyy-MM-dd")
    p = SEARCH_LINK_PARTS
    return F.concat(
        F.lit(p[0]), day, F.lit(p[1]), day,
        F.lit(p[2]), pitcher.cast("string"),
        F.lit(p[3]), batter.cast("string"),
        F.lit(p[4]), inning.cast("string"),
        F.lit(p[5]), F.year(game_date).cast("string"), F.lit(p[6]),
    )


def headline(pitcher_title: Column, batter_title: Column, game_date: Column) -> Column:
    """``Min-Ho Seo vs T.J. O'Dell — September 30, 2023`` from title-cased names."""
    return F.concat(
        pitcher_title, F.lit(" vs "), batter_title,
        F.lit(f" {EM_DASH} "), F.date_format(game_date, HEADLINE_DATE_FORMAT),
    )


def speed_text(speed: Column) -> Column:
    """``95.0 mph``: the shortest decimal form of the speed; NaN and null give null."""
    ok = speed.isNotNull() & ~F.isnan(speed)
    return F.when(ok, F.concat(speed.cast("string"), F.lit(" mph")))


def zone_text(zone: Column) -> Column:
    """``Zone 5`` from an integer zone; null gives null."""
    return F.concat(F.lit("Zone "), zone.cast("string"))
