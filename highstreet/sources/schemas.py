"""Table and JSON Lines schemas for the site's five datasets."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLOAT = FloatType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampNTZType()
_STRING_MAP = MapType(_STRING, _STRING)

VOTE_COLUMNS = ("useful", "funny", "cool")

# The kinds of compliment that a user can receive; each has its own counter column.
COMPLIMENT_KINDS = (
    "hot more profile cute list note plain cool funny writer photos".split()
)
COMPLIMENT_COLUMNS = tuple(f"compliment_{kind}" for kind in COMPLIMENT_KINDS)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


BUSINESSES_SCHEMA = _build_schema(
    business_id=_STRING,
    name=_STRING,
    address=_STRING,
    city=_STRING,
    state=_STRING,
    postal_code=_STRING,
    latitude=_FLOAT,
    longitude=_FLOAT,
    stars=_FLOAT,
    review_count=_INT,
    is_open=_INT,
    attributes=_STRING_MAP,
    categories=_STRING,
    hours=_STRING_MAP,
)
SITE_USERS_SCHEMA = _build_schema(
    user_id=_STRING,
    name=_STRING,
    review_count=_INT,
    member_since=_STRING,
    friends=_STRING,
    **dict.fromkeys(VOTE_COLUMNS, _INT),
    fans=_INT,
    elite=_STRING,
    average_stars=_FLOAT,
    **dict.fromkeys(COMPLIMENT_COLUMNS, _INT),
)
REVIEWS_SCHEMA = _build_schema(
    review_id=_STRING,
    user_id=_STRING,
    business_id=_STRING,
    stars=_DOUBLE,
    **dict.fromkeys(VOTE_COLUMNS, _LONG),
    text=_STRING,
    date=_TIMESTAMP,
)
CHECKINS_SCHEMA = _build_schema(business_id=_STRING, date=_STRING)
TIPS_SCHEMA = _build_schema(
    user_id=_STRING,
    business_id=_STRING,
    text=_STRING,
    date=_TIMESTAMP,
    compliment_count=_LONG,
)
FEED_LINES_SCHEMA = _build_schema(
    line_id=_LONG, dataset=_STRING, delivered_at=_TIMESTAMP, line=_STRING
)


@dataclass(frozen=True)
class Dataset:
    """A dataset's source name, table name, schema and required ID columns."""

    name: str
    table: str
    schema: StructType
    ids: tuple[str, ...]

    @property
    def time_columns(self) -> list[str]:
        """The timestamp columns, which are stored as strings in JSON."""
        return [field.name for field in self.schema if field.dataType == _TIMESTAMP]

    @property
    def json_schema(self) -> StructType:
        """The schema of the dataset's JSON records."""
        types = {field.name: field.dataType for field in self.schema}
        return _build_schema(**(types | dict.fromkeys(self.time_columns, _STRING)))


BUSINESS = Dataset("business", "businesses", BUSINESSES_SCHEMA, ("business_id",))
USER = Dataset("user", "site_users", SITE_USERS_SCHEMA, ("user_id",))
REVIEW = Dataset(
    "review", "reviews", REVIEWS_SCHEMA, ("review_id", "user_id", "business_id")
)
CHECKIN = Dataset("checkin", "checkins", CHECKINS_SCHEMA, ("business_id",))
TIP = Dataset("tip", "tips", TIPS_SCHEMA, ("user_id", "business_id"))
DATASETS = (BUSINESS, USER, REVIEW, CHECKIN, TIP)

TABLE_SCHEMAS = {dataset.table: dataset.schema for dataset in DATASETS} | {
    "feed_lines": FEED_LINES_SCHEMA
}
