"""A hand-made input where each visitor isolates one rule.

All rows are made up for the tests. a: two paid visits then an organic one;
b: no lead; c: lead earlier on the visit's day; d: paid visit after the
lead's day; e: two qualifying leads; f, g: organic only / null medium;
h: won status without a reason; i: null campaign; j: lost lead with an
amount; k: two visits at one instant; z: lead without visits. Spend: equal
totals in both feeds on 06-01, unequal on 06-05, spend without traffic on
06-09.
"""

from __future__ import annotations

import datetime as dt

from touchpoint.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SESSIONS = [
    ("a", "2023-06-01 09:00:00", "vk", "cpc", "alpha"),
    ("a", "2023-06-02 10:00:00", "yandex", "cpc", "alpha"),
    ("a", "2023-06-03 10:00:00", "google", "organic", None),
    ("b", "2023-06-02 11:00:00", "yandex", "cpc", "alpha"),
    ("c", "2023-06-02 18:00:00", "yandex", "cpc", "alpha"),
    ("d", "2023-06-01 12:00:00", "vk", "cpc", "beta"),
    ("d", "2023-06-05 12:00:00", "vk", "cpc", "beta"),
    ("e", "2023-06-01 13:00:00", "vk", "cpc", "beta"),
    ("f", "2023-06-01 14:00:00", "google", "organic", None),
    ("g", "2023-06-01 15:00:00", "direct", None, None),
    ("h", "2023-06-01 16:00:00", "vk", "cpc", "beta"),
    ("i", "2023-06-04 09:00:00", "telegram", "social", None),
    ("j", "2023-06-02 12:00:00", "yandex", "cpc", "alpha"),
    ("k", "2023-06-03 08:00:00", "yandex", "cpc", "alpha"),
    ("k", "2023-06-03 08:00:00", "vk", "cpc", "alpha"),
]

LEADS = [
    ("a", "001", 1000, "2023-06-04 10:00:00", "won", "group", 142),
    ("c", "002", 500, "2023-06-02 08:00:00", "won", "group", 142),
    ("d", "003", 900, "2023-06-03 12:00:00", "won", "solo", 142),
    ("e", "004", 300, "2023-06-02 13:00:00", "won", "solo", 142),
    ("e", "005", 800, "2023-06-06 13:00:00", "won", "group", 142),
    ("f", "006", 400, "2023-06-08 14:00:00", "won", "group", 142),
    ("h", "007", 200, "2023-06-03 16:00:00", None, "solo", 142),
    ("j", "008", 70, "2023-06-03 12:00:00", "lost", None, 143),
    ("z", "009", 600, "2023-06-03 09:00:00", "won", "group", 142),
]

YA_ADS = [
    ("2023-06-02 00:00:00", "yandex", "cpc", "alpha", 300),
    ("2023-06-02 12:00:00", "yandex", "cpc", "alpha", 101),
    ("2023-06-09 00:00:00", "yandex", "cpc", "alpha", 999),
    ("2023-06-01 00:00:00", "vk", "cpc", "beta", 250),
    ("2023-06-05 00:00:00", "vk", "cpc", "beta", 40),
]

VK_ADS = [
    ("2023-06-01 00:00:00", "vk", "cpc", "beta", 250),
    ("2023-06-05 00:00:00", "vk", "cpc", "beta", 60),
    ("2023-06-04 00:00:00", "telegram", "social", None, 30),
]


def write_edge_tables(spark, folder: str) -> None:
    """Write the four tables as Parquet under ``folder`` with declared schemas."""
    write_tables(spark, folder, SESSIONS, LEADS, YA_ADS, VK_ADS)


def write_tables(spark, folder: str, sessions: list, leads: list, ya_ads: list, vk_ads: list) -> None:
    """Write rows shaped as above; a visit may name its landing page as a sixth value."""
    sessions = [
        (v, ts(t), page[0] if page else f"https://example.test/{v}", s, m, c, None) for v, t, s, m, c, *page in sessions
    ]
    leads = [(v, lid, amt, ts(t), r, fmt, st) for v, lid, amt, t, r, fmt, st in leads]

    def ads(rows, base):
        return [(base + i, "campaign", s, m, c, None, ts(t), spent) for i, (t, s, m, c, spent) in enumerate(rows)]

    tables = {
        "sessions": (sessions, SESSIONS_SCHEMA),
        "leads": (leads, LEADS_SCHEMA),
        "ya_ads": (ads(ya_ads, 100), ADS_SCHEMA),
        "vk_ads": (ads(vk_ads, 200), ADS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
