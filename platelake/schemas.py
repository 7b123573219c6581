"""Schema definitions for the logs and their related tables."""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `bases` followed by `fields`, all nullable."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def prune_schema(data_type: DataType, paths: Collection[str]) -> DataType:
    """Prune `data_type` to the leaf fields at `paths`, such as 'plates.car.color.name'."""
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    if not isinstance(data_type, StructType):
        return data_type
    subpaths = defaultdict(list)
    for name, _, subpath in (path.partition(".") for path in paths):
        subpaths[name].append(subpath)
    selected = [field for field in data_type if field.name in subpaths]
    return record(
        **{
            field.name: prune_schema(field.dataType, subpaths[field.name])
            for field in selected
        }
    )


_NUMBERS = ArrayType(DOUBLE)
_NAMED_CANDIDATES = ArrayType(record(name=TEXT, confidence=DOUBLE))

# One vehicle detected in an image. Boxes are four x, y corners; confidences are percentages.
PLATE = record(
    text=TEXT,
    warpedBox=_NUMBERS,
    confidences=_NUMBERS,
    country=ArrayType(record(code=TEXT, name=TEXT, state=TEXT, confidence=DOUBLE)),
    car=record(
        confidence=DOUBLE,
        warpedBox=_NUMBERS,
        bodyStyle=_NAMED_CANDIDATES,
        color=_NAMED_CANDIDATES,
        makeModelYear=ArrayType(
            record(make=TEXT, model=TEXT, year=TEXT, confidence=DOUBLE)
        ),
    ),
)

# The JSON document that a recognizer writes for one image.
LOG_DOCUMENT = record(frame_id=LONG, timestamp=TEXT, plates=ArrayType(PLATE))

# A staged log: the document, its source camera and its arrival time.
FRAME = record(LOG_DOCUMENT, source=TEXT, received_at=TIMESTAMP)

# A raw file. Its content is null if it could not be read.
LOG_FILE = record(path=TEXT, source=TEXT, modified_at=TIMESTAMP, content=TEXT)

CAMERA = record(source=TEXT, site=TEXT, x_km=DOUBLE, y_km=DOUBLE)

LOOKUP_REQUEST = record(request_id=LONG, received_at=TIMESTAMP, body=TEXT)

ERASURE_REQUEST = record(erasure_id=LONG, plate_text=TEXT, requested_at=TIMESTAMP)

# A manually reviewed detection with its ground-truth labels.
PLATE_REVIEW = record(
    review_id=LONG,
    source=TEXT,
    frame_id=LONG,
    timestamp=TEXT,
    plate=PLATE,
    true_text=TEXT,
    true_body_style=TEXT,
    reviewed_at=TIMESTAMP,
)
