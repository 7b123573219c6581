"""Axis-aligned bounding boxes in image coordinates, where y increases downward."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, struct


class Box(NamedTuple):
    """A bounding box defined by four column expressions."""

    left: Column
    top: Column
    right: Column
    bottom: Column

    @classmethod
    def named(cls, prefix: str) -> Box:
        """Create a box from the columns `<prefix>left`, `<prefix>top`, and so on."""
        return cls(*[col(prefix + edge) for edge in cls._fields])

    @classmethod
    def spanning(cls, x1: Column, y1: Column, x2: Column, y2: Column) -> Box:
        """Create a box from two opposite corners, given in either order."""
        return cls(least(x1, x2), least(y1, y2), greatest(x1, x2), greatest(y1, y2))

    @property
    def width(self) -> Column:
        return self.right - self.left

    @property
    def height(self) -> Column:
        return self.bottom - self.top

    @property
    def area(self) -> Column:
        return self.width * self.height

    @property
    def centre(self) -> tuple[Column, Column]:
        return (self.left + self.right) / 2, (self.top + self.bottom) / 2

    def contains(self, x: Column, y: Column) -> Column:
        """Check whether a point is inside the box or on its boundary."""
        return x.between(self.left, self.right) & y.between(self.top, self.bottom)

    def shared_area(self, other: Box) -> Column:
        """Return the intersection area of the two boxes."""
        width = least(self.right, other.right) - greatest(self.left, other.left)
        height = least(self.bottom, other.bottom) - greatest(self.top, other.top)
        return greatest(width, lit(0.0)) * greatest(height, lit(0.0))

    def as_struct(self) -> Column:
        """Return the box as a struct column that `Box.named("<column>.")` can read back."""
        return struct(*[value.alias(edge) for edge, value in zip(self._fields, self)])
