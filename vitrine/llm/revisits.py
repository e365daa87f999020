"""Resolution of not-modified revisit records in web captures.

A crawler that is told "not modified" stores a revisit record without content.  It is resolved with the latest
earlier full response of the same canonical URL: if their validators agree, the revisit has that response's content and
its headers, updated by those that a not-modified answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that describe the stored content or the connection; a not-modified answer does not change them.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")
#: Query parameters that name where a visitor came from, not what the page shows.
TRACKING = r"^(utm_[^=]*|gclid|fbclid)(=.*)?$"


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same page; null stays null.

    http and https count as one.  Host names are lower-cased; default ports, fragments, tracking parameters and a
    path's last slash go; the other parameters are sorted.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?]*)", 1))
    path = F.regexp_extract(bare, r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*)?([^?]*)", 1)
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), F.regexp_replace(path, r"/+$", ""),
                    F.when(kept == "", "").otherwise(F.concat(F.lit("?"), kept)))


def lower_names(headers: Column) -> Column:
    """A header map with lower-case names; of names that differ in case alone, the first counts.  Null: no headers."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    value = lambda n: F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == n)[0]["value"]
    return F.coalesce(F.map_from_arrays(names, F.transform(names, value)), F.create_map().cast("map<string,string>"))


def _agree(old: Column, new: Column) -> Column:
    """Whether two header maps name the same content: by ETag, else by modification date; NULL if they share neither.

    A weak ETag equals its strong form.
    """
    plain = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(plain(old) == plain(new), old["last-modified"] == new["last-modified"])


def latest_responses(records: DataFrame) -> DataFrame:
    """``record_id, page, new, last`` for every revisit: its id, canonical URL and headers, and the response before it.

    ``last`` is the time and id of the latest earlier response of that URL, or null.
    A busy URL's records are split by day.  Within a day a window finds the latest response; from earlier days only
    each day's last response counts.  Of responses at the same time the one with the largest id is the latest.
    """
    rows = records.select("record_id", "kind", F.unix_micros("fetched").alias("at"),
                          F.to_date("fetched").alias("day"), canonical_url(F.col("url")).alias("page"),
                          F.when(F.col("kind") == "revisit", lower_names(F.col("headers"))).alias("new"))
    usable = (F.col("kind") == "response") & F.col("page").isNotNull() & F.col("at").isNotNull()
    answer = F.when(usable, F.struct("at", "record_id"))
    days = rows.groupBy("page", "day").agg(F.max(answer).alias("last"))
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carried", F.max("last").over(before)).select("page", "day", "carried")
    earlier = Window.partitionBy("page", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("same_day", F.max(answer).over(earlier)).where(F.col("kind") == "revisit")
            .join(days, ["page", "day"], "left")
            .select("record_id", "page", "new", F.coalesce("same_day", "carried").alias("last")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with the response it stands for.

    ``records`` has ``record_id``, ``url``, ``fetched`` (timestamp), ``kind`` (response or revisit), ``headers`` (map of
    names to values) and ``payload``.  Returns ``record_id, canonical_url, refers_to, outcome, headers, payload``.  The
    outcome is ``resolved``, ``changed`` (the ETag or else the modification date differs), ``unconfirmed`` (the two records
    share neither, so nothing shows that the content is the same) or ``no response`` (none is earlier, or the URL or time
    is missing).  Only resolved revisits have a payload and merged headers; the others keep their own.  Other kinds of record are ignored.  Ids may be missing or repeated: each revisit gives one row, and
    of responses with the same URL, time and id the one with the greatest payload counts.
    """
    # A response is known by URL, time and id together; a missing id equals another one inside a struct.
    stored = records.where(F.col("kind") == "response").groupBy(
        canonical_url(F.col("url")).alias("page"),
        F.struct(F.unix_micros("fetched").alias("at"), "record_id").alias("last"),
    ).agg(F.max(F.struct("payload", F.map_entries(lower_names(F.col("headers"))).alias("old"))).alias("stored"))
    joined = latest_responses(records).join(stored, ["page", "last"], "left").select(
        "record_id", F.col("page").alias("canonical_url"), "last", F.col("last")["record_id"].alias("refers_to"), "new",
        F.map_from_entries(F.col("stored")["old"]).alias("old"), F.col("stored")["payload"].alias("payload"))
    same = _agree(F.col("old"), F.col("new"))
    outcome = (F.when(F.col("last").isNull(), "no response").when(same.isNull(), "unconfirmed")
               .when(same, "resolved").otherwise("changed"))
    changed = F.map_filter("new", lambda k, _: ~k.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda k, _: ~F.map_contains_key(changed, k)), changed)
    done = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "canonical_url", "refers_to", "outcome", F.when(done, merged).otherwise(F.col("new")).alias("headers"),
        F.when(done, F.col("payload")).alias("payload"))
