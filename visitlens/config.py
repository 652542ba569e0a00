"""Business lists that drive labelling, segmentation and scoring.

The lists live in a small ``segment_lists`` table (list_name, position, item) so
that analysts can change them without touching code. ``SegmentLists.defaults()``
holds the values the analysis was designed with.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A segment table is configuration, not data: refuse anything implausibly large
# before bringing it to the driver.
MAX_SEGMENT_ROWS = 100_000

# Scoring vocabularies are keyed by the column they encode.
SCORING_COLUMNS = ["device_category", "utm_medium", "utm_source", "geo_country", "geo_city"]


@dataclass(frozen=True)
class SegmentLists:
    """Ordered business lists used by every job."""

    target_action: list[str] = field(default_factory=list)
    organic_medium: list[str] = field(default_factory=list)
    social_source: list[str] = field(default_factory=list)
    presence_city: list[str] = field(default_factory=list)
    product_page_marker: list[str] = field(default_factory=list)
    scoring_vocabulary: dict[str, list[str]] = field(default_factory=dict)

    @staticmethod
    def defaults() -> "SegmentLists":
        return SegmentLists(
            # Event actions that count as a conversion.
            target_action=[
                "sub_car_claim_click",
                "sub_car_claim_submit_click",
                "sub_open_dialog_click",
                "sub_custom_question_submit_click",
                "sub_call_number_click",
                "sub_callback_submit_click",
                "sub_submit_success",
                "sub_car_request_submit_click",
            ],
            # Traffic mediums counted as organic; every other medium is paid.
            organic_medium=["organic", "referral", "(none)"],
            # Source ids of the six social networks.
            social_source=[
                "QxAxdyPLuQMEcrdZWdWb",
                "MvfHsxITijuriZxsqZqt",
                "ISrKoXQCxqqYvAZICvjs",
                "IZEXUFLARCUMynmHNBGo",
                "PlbkrSYoHuZBWfYjYnfw",
                "gVRrcxiDQubJiljoTbGm",
            ],
            # Cities where the service is present.
            presence_city=["Moscow", "Moscow Oblast", "Saint Petersburg", "St. Petersburg"],
            # Path fragments that mark a car card (product page).
            product_page_marker=["/cars/", "/auto/"],
            # Ordered vocabularies of the scoring service; the index is the code.
            scoring_vocabulary={
                "device_category": ["mobile", "desktop", "tablet"],
                "utm_medium": ["banner", "cpc", "(none)", "cpm", "referral", "organic", "email", "push"],
                "utm_source": ["ZpYIoDJMcFzVoPFsHGJL", "fDLlAcSmythWSCVMvqvL", "kjsLglQLzykiRbcDiGcD"],
                "geo_country": ["Russia", "unknown"],
                "geo_city": ["Moscow", "Saint Petersburg", "unknown"],
            },
        )

    def vocabulary(self, column: str) -> list[str]:
        """Scoring vocabulary of a column; an unknown column uses ['unknown']."""
        return self.scoring_vocabulary.get(column, ["unknown"])

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "SegmentLists":
        return SegmentLists(**json.loads(text))


def segment_lists_from_table(table: DataFrame) -> SegmentLists:
    """Read the lists from a (list_name, position, item) table, in position order.

    The table is tiny configuration; its size is checked before it reaches the
    driver. Lists absent from the table fall back to the defaults.
    """
    rows = (
        table.select("list_name", "position", "item")
        .dropDuplicates(["list_name", "position"])
        .limit(MAX_SEGMENT_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_SEGMENT_ROWS:
        raise ValueError(f"segment table holds more than {MAX_SEGMENT_ROWS} rows")
    lists: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        lists.setdefault(r["list_name"], []).append((r["position"], r["item"]))
    ordered = {name: [item for _, item in sorted(items)] for name, items in lists.items()}
    base = SegmentLists.defaults()
    vocab = dict(base.scoring_vocabulary)
    for name, items in ordered.items():
        if name.startswith("score_"):
            vocab[name[len("score_"):]] = items
    return SegmentLists(
        target_action=ordered.get("target_action", base.target_action),
        organic_medium=ordered.get("organic_medium", base.organic_medium),
        social_source=ordered.get("social_source", base.social_source),
        presence_city=ordered.get("presence_city", base.presence_city),
        product_page_marker=ordered.get("product_page_marker", base.product_page_marker),
        scoring_vocabulary=vocab,
    )


def load_segment_lists(spark: SparkSession, data_dir: str) -> SegmentLists:
    """Lists from ``<data_dir>/segment_lists.parquet``."""
    return segment_lists_from_table(spark.read.parquet(f"{data_dir}/segment_lists.parquet"))


def lists_as_table(spark: SparkSession, lists: SegmentLists) -> DataFrame:
    """The lists back as a (list_name, position, item) DataFrame."""
    rows = []
    for name in ["target_action", "organic_medium", "social_source", "presence_city", "product_page_marker"]:
        rows += [(name, i, v) for i, v in enumerate(getattr(lists, name))]
    for col, items in lists.scoring_vocabulary.items():
        rows += [(f"score_{col}", i, v) for i, v in enumerate(items)]
    return spark.createDataFrame(rows, "list_name string, position int, item string").orderBy(
        "list_name", F.col("position")
    )
