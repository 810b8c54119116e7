"""Ad-network rules on a table of names."""

from __future__ import annotations

from adsift.functions.expressions import campaign_network

CASES = [
    ("acq_gg_search_x", "Paid Search", "Google"),
    ("gg_search_x", "Paid Search", "Google"),  # through "search"
    ("fb_story_x", "Display", "Other"),  # no leading underscore
    ("ACQ_FB_FEED_X", "Display", "Facebook"),
    ("promo_pmax_x", "Display", "Google"),
    ("x_dsa_y", "Paid Search", "Google"),
    ("x_demandgen_y", "Display", "Google"),
    ("brand_google_x", "Paid Search", "Google"),
    ("b2s-surround_x", "Display", "Facebook"),
    ("b2s_surround_x", "Display", "Facebook"),
    ("acq_clicklink_x", "Display", "Facebook"),
    ("acq_clicklink_x", "Paid Search", "Other"),
    ("x_fb_search_y", "Paid Search", "Facebook"),  # the Facebook rule comes before "search"
    ("x_gg_fb_y", "Display", "Google"),
    ("(not set)", "Display", "Other"),
    (None, "Display", "Other"),
]


def test_network_table(spark):
    df = spark.createDataFrame([(n, c) for n, c, _ in CASES], "campaign string, channel string")
    got = [r["network"] for r in df.select(campaign_network().alias("network")).collect()]
    assert got == [want for _, _, want in CASES]
