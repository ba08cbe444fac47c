"""Names of the chat colour codes, as the audience report prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour code -> name: 0 white, 1 orange-red, 2 sky blue, 3 blue-green,
# 4 orange, 5 purple, 6 pink; any other code is named "empty".
COLOR_NAMES = {
    0: "纯白色",
    1: "橙红色",
    2: "天蓝色",
    3: "青绿色",
    4: "纯橙色",
    5: "纯紫色",
    6: "粉红色",
}
UNKNOWN_COLOR_NAME = "空"


def color_name(code: Column) -> Column:
    """The name of a colour code, with a fallback for codes outside 0..6."""
    pairs = []
    for k, v in COLOR_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code), F.lit(UNKNOWN_COLOR_NAME))
