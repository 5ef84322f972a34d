"""Star and episode identifiers and survey time labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.functions.geometry import col


def star_id(ccd_num, orig_catid) -> Column:
    """``ref_<ccd>_<catid>``; null when either part is null."""
    return F.concat(F.lit("ref_"), col(ccd_num).cast("string"), F.lit("_"),
                    col(orig_catid).cast("string"))


def episode_id(star, t_begin) -> Column:
    """``ab_<star id>_<begin time>``; null when either part is null."""
    return F.concat(F.lit("ab_"), col(star), F.lit("_"), col(t_begin).cast("string"))


def star_of_episode(episode) -> Column:
    """The star id inside an episode id: between the leading 'ab_' and the last '_'."""
    return F.regexp_extract(col(episode), r"^ab_(.+)_[^_]*$", 1)


def block_star_id(ccd_num, block_index, orig_catid) -> Column:
    """The block form of a star id, ``ref_<ccd>_<block>_<catid>``."""
    return F.concat(F.lit("ref_"), col(ccd_num).cast("string"), F.lit("_"), col(block_index).cast("string"),
                    F.lit("_"), col(orig_catid).cast("string"))


def split_ids(ident) -> dict[str, Column]:
    """Parts of a star id (short or block form) or of an episode id.

    Returns ``ccd_num``, ``block_index`` (block form only), ``orig_catid`` and
    ``t_begin`` (episode ids only); parts that do not fit are null.
    """
    c = col(ident)
    star = F.when(c.startswith("ab_"), star_of_episode(c)).otherwise(c)
    short = r"^ref_(-?\d+)_(-?\d+)$"
    block = r"^ref_(-?\d+)_(-?\d+)_(-?\d+)$"

    def part(pattern, i):
        return F.nullif(F.regexp_extract(star, pattern, i), F.lit("")).try_cast("int")

    begin = F.when(c.startswith("ab_"), F.regexp_extract(c, r"_(-?\d+)$", 1).try_cast("long"))
    return {"ccd_num": F.coalesce(part(short, 1), part(block, 1)),
            "block_index": part(block, 2),
            "orig_catid": F.coalesce(part(short, 2), part(block, 3)),
            "t_begin": begin}


def catid_of_star(star) -> Column:
    """The row number at the end of a star id (``ref_<ccd>_<catid>``)."""
    return F.regexp_extract(col(star), r"_(-?\d+)$", 1).cast("long")


def night_label(timestamp) -> Column:
    """yyyyMMdd of the night a survey second belongs to; a night spans midnight."""
    days = F.floor((col(timestamp) - F.lit(settings.NIGHT_SHIFT_S)) / F.lit(86400)).cast("int")
    return F.date_format(F.date_add(F.lit(settings.NIGHT_BASE_DATE).cast("date"), days),
                         "yyyyMMdd")


def event_time(timestamp) -> Column:
    """Survey seconds as a UTC timestamp."""
    return F.timestamp_seconds(col(timestamp) + F.lit(settings.SURVEY_EPOCH_UNIX))


def survey_seconds(ts) -> Column:
    """A timestamp as survey seconds with microseconds kept (double)."""
    return (F.unix_micros(col(ts)) - F.lit(settings.SURVEY_EPOCH_UNIX * 1_000_000)) / F.lit(1e6)
