"""Definitions of the five side tables used to enrich tickets, including their join keys."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.attractions import LOCATED_ATTRACTIONS, located_attractions
from kerbline.plans.businesses import LOCATED_BUSINESSES, located_businesses
from kerbline.plans.events import LOCATED_EVENTS, located_events
from kerbline.plans.schools import LOCATED_SCHOOLS, located_schools
from kerbline.plans.weather import HOURLY_WEATHER, hourly_weather
from kerbline.sources.sinks import read_table


@dataclass(frozen=True)
class SideTable:
    """A side table definition: its output table, build function, and mapping from ticket join keys to its columns."""

    name: str
    table: str
    build: Callable[[SparkSession, str], DataFrame]
    keys: Mapping[str, str]

    @property
    def flag(self) -> str:
        """Name of the boolean column indicating whether a ticket matched a row in this table."""
        return f"matched_{self.name}"

    def load(
        self, spark: SparkSession, data_dir: str, stored_dir: str | None = None
    ) -> DataFrame:
        """Read the table an upstream job wrote to ``stored_dir`` if set; otherwise build it from the sources."""
        return (
            read_table(spark, stored_dir, self.table)
            if stored_dir
            else self.build(spark, data_dir)
        )


_STREET_JOIN_KEYS = {"borough": "borough", "street": "street_code"}

# Events cause street closures well beyond their own location, so they join on borough and day only.
EVENTS = SideTable(
    "events",
    LOCATED_EVENTS,
    located_events,
    {"borough": "borough", "day": "event_date"},
)
SCHOOLS = SideTable(
    "schools",
    LOCATED_SCHOOLS,
    located_schools,
    {**_STREET_JOIN_KEYS, "year": "data_year"},
)
ATTRACTIONS = SideTable(
    "attractions", LOCATED_ATTRACTIONS, located_attractions, _STREET_JOIN_KEYS
)
BUSINESSES = SideTable(
    "businesses", LOCATED_BUSINESSES, located_businesses, _STREET_JOIN_KEYS
)
WEATHER = SideTable(
    "weather",
    HOURLY_WEATHER,
    hourly_weather,
    {"borough": "borough", "day": "weather_date", "hour": "weather_hour"},
)

SIDE_TABLES = {
    side_table.name: side_table
    for side_table in (EVENTS, SCHOOLS, ATTRACTIONS, BUSINESSES, WEATHER)
}


def get_side_tables(names: Iterable[str]) -> list[SideTable]:
    """Look up side tables by name, removing duplicates and preserving order."""
    names = list(dict.fromkeys(names))
    unknown_names = [name for name in names if name not in SIDE_TABLES]
    if unknown_names or not names:
        raise ValueError(
            f"Unknown side tables {unknown_names}; choose at least one of {', '.join(SIDE_TABLES)}"
        )
    return [SIDE_TABLES[name] for name in names]
