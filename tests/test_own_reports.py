"""Reports beyond the standard set, against a pandas brute force over the same rows and on
small hand-built rows with repeated, early, NULL and boundary values."""

import math
from datetime import date, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from reelstat.operators import audience as audience_ops
from reelstat.operators import growth
from reelstat.plans import audience, history


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comment_refetch_report(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    raw = pq.read_table(f"{root}/video_comments.parquet").to_pandas()
    raw["like_count"] = pd.to_numeric(raw["like_count"].replace("", None), errors="coerce")
    raw["reply_count"] = pd.to_numeric(raw["reply_count"].replace("", None), errors="coerce")
    want = {}
    for vid, g in raw.groupby("video_id", dropna=False):
        versions = g.groupby("comment_id")[["like_count", "reply_count", "updated_at"]].apply(
            lambda x: len({tuple(None if pd.isna(v) else v for v in row) for row in x.itertuples(index=False)}))
        exact = len(g) - len(g.drop_duplicates())
        want[vid] = (len(g), g["comment_id"].nunique(), exact, int((versions > 1).sum()))
    got = {r.video_id: (r.rows, r.comments, r.exact_repeats, r.refetched_changed)
           for r in audience.comment_refetch_report(spark, root).collect()}
    assert got == want


def test_engagement_decay_matches_pandas(spark, sf01):
    daily = history.video_daily_growth(spark, sf01).toPandas()
    videos = history.Layers(spark, sf01).distinct_videos.select(
        "video_id", "video_type", "video_published_at").toPandas().dropna(subset=["video_published_at"])
    df = daily.dropna(subset=["views_gained"]).merge(videos, on="video_id")
    df["age"] = (pd.to_datetime(df["reading_date"]) - df["video_published_at"].dt.normalize()).dt.days
    df = df[df["age"] >= 0]
    bands = [(0, 7, "0-7d"), (8, 30, "8-30d"), (31, 90, "31-90d"), (91, 365, "91-365d")]
    df["band"] = [next((b for lo, hi, b in bands if lo <= a <= hi), "365d+") for a in df["age"]]
    df["vpd"] = df["views_gained"] / df["days_since_prev"]
    want = df.groupby(["video_type", "band"]).agg(readings=("vpd", "size"), videos=("video_id", "nunique"),
                                                 v=("vpd", "mean"))
    got = {(r.video_type, r.age_band): r for r in history.video_engagement_decay(spark, sf01).collect()}
    assert len(got) == len(want)
    for (t, b), w in want.iterrows():
        g = got[(t, b)]
        assert (g.readings, g.videos) == (w.readings, w.videos)
        assert math.isclose(g.avg_views_per_day, w.v, rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_commenter_retention_matches_pandas(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    silver = history.Layers(spark, root).silver_comments.select("author_channel_id", "published_at").toPandas()
    silver = silver[silver["published_at"].notna() & silver["author_channel_id"].notna()
                    & (silver["author_channel_id"] != "")]
    days = {}
    for who, when in zip(silver["author_channel_id"], silver["published_at"]):
        days.setdefault(who, set()).add(when.date())
    newest = max(d for ds in days.values() for d in ds)
    want = {}
    for ds in days.values():
        for d in ds:
            later = [e for e in ds if e > d]
            gap = (min(later) - d).days if later else None
            row = want.setdefault(d, [0, 0, 0])
            row[0] += 1
            row[1] += gap is not None and gap <= 7
            row[2] += gap is not None and gap <= 30
    got = {r.comment_date: r for r in audience.commenter_retention(spark, root).collect()}
    assert set(got) == set(want)
    for d, (n, r7, r30) in want.items():
        g = got[d]
        assert (g.commenters, g.returned_7d, g.returned_30d) == (n, r7, r30)
        assert math.isclose(g.retention_7d, round(100 * r7 / n, 2), abs_tol=0.005 + 1e-9)
        assert g.complete_7d == ((d - newest).days <= -7)
        assert g.complete_30d == ((d - newest).days <= -30)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_playlist_growth_matches_pandas(spark, data_dir, folder):
    raw = pq.read_table(f"{data_dir}/{folder}/playlist_items.parquet").to_pandas()
    raw = raw[raw["playlist_id"].notna() & raw["id"].notna()]
    raw["added"] = pd.to_datetime(raw["publishedAt"].replace("", None), utc=True, format="ISO8601").dt.tz_localize(None)
    first = raw.groupby(["playlist_id", "id"])["added"].min().dropna().reset_index()
    first["day"] = first["added"].dt.date
    want = {}
    for pl, g in first.groupby("playlist_id"):
        total = 0
        for day, n in sorted(g.groupby("day").size().items()):
            total += n
            want[(pl, day)] = (n, total)
    got = {(r.playlist_id, r.added_date): (r.items_added, r.items_to_date)
           for r in history.playlist_growth(spark, f"{data_dir}/{folder}").collect()}
    assert got == want


def test_commenter_retention_hand_built(spark):
    rows = [
        ("a", datetime(2025, 1, 1, 9)), ("a", datetime(2025, 1, 1, 22)),  # two comments on one day
        ("a", datetime(2025, 1, 8, 0)),    # exactly 7 days later
        ("b", datetime(2025, 1, 1, 5)), ("b", datetime(2025, 1, 31, 5)),  # 30 days later
        ("c", datetime(2025, 1, 1, 5)), ("c", datetime(2025, 2, 1, 5)),   # 31 days later
        ("", datetime(2025, 1, 1, 5)), (None, datetime(2025, 1, 2, 5)),   # no commenter
        ("d", None),                                                      # no time
    ]
    df = spark.createDataFrame(rows, "author_channel_id string, published_at timestamp_ntz")
    got = {r.comment_date: r for r in audience_ops.commenter_retention(df).collect()}
    assert set(got) == {date(2025, 1, 1), date(2025, 1, 8), date(2025, 1, 31), date(2025, 2, 1)}
    first = got[date(2025, 1, 1)]
    assert (first.commenters, first.returned_7d, first.returned_30d) == (3, 1, 2)
    assert (first.retention_7d, first.retention_30d) == (33.33, 66.67)
    assert first.complete_7d and first.complete_30d
    last = got[date(2025, 2, 1)]
    assert (last.commenters, last.returned_7d, last.complete_7d) == (1, 0, False)


def test_playlist_growth_hand_built(spark):
    rows = [
        ("p1", "e1", datetime(2025, 1, 1, 1)), ("p1", "e1", datetime(2025, 1, 1, 1)),  # repeated row
        ("p1", "e2", datetime(2025, 1, 3, 1)), ("p1", "e2", datetime(2025, 1, 1, 23)),  # earliest wins
        ("p1", "e3", datetime(2025, 1, 3, 2)),
        ("p1", "e4", None),                                                             # no added time
        ("p2", "e5", datetime(2025, 1, 2, 0)),
        (None, "e6", datetime(2025, 1, 2, 0)),                                          # no playlist
    ]
    df = spark.createDataFrame(rows, "playlist_id string, playlist_item_id string, added_at timestamp_ntz")
    got = {(r.playlist_id, r.added_date): (r.items_added, r.items_to_date)
           for r in growth.playlist_growth(df).collect()}
    assert got == {("p1", date(2025, 1, 1)): (2, 2), ("p1", date(2025, 1, 3)): (1, 3),
                   ("p2", date(2025, 1, 2)): (1, 1)}
