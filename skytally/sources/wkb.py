"""Well-known binary (WKB) for polygons and multipolygons, the geometry encoding used by GeoParquet."""

import io
import struct

from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# WKB byte order flag and geometry type codes.
LITTLE_ENDIAN, POLYGON, MULTIPOLYGON = 1, 3, 6


def encode_wkb(geometry_type: str | None, polygons: list | None) -> bytes | None:
    if polygons is None:
        return None
    if geometry_type == "Polygon":
        return _encode_polygon(polygons[0])
    return struct.pack("<BII", LITTLE_ENDIAN, MULTIPOLYGON, len(polygons)) + b"".join(
        map(_encode_polygon, polygons)
    )


def decode_wkb(wkb: bytes | None) -> tuple[str | None, list | None]:
    """Decode little- or big-endian WKB into its geometry type and polygons."""
    return (None, None) if wkb is None else _decode_shape(io.BytesIO(wkb))


def _encode_polygon(rings: list) -> bytes:
    return struct.pack("<BII", LITTLE_ENDIAN, POLYGON, len(rings)) + b"".join(
        map(_encode_ring, rings)
    )


def _encode_ring(ring: list) -> bytes:
    return struct.pack(
        f"<I{2 * len(ring)}d",
        len(ring),
        *(coord for vertex in ring for coord in vertex[:2]),
    )


def _decode_shape(stream: io.BytesIO) -> tuple[str, list]:
    byte_order = "<" if stream.read(1)[0] == LITTLE_ENDIAN else ">"
    type_code, count = struct.unpack(f"{byte_order}II", stream.read(8))
    if type_code == MULTIPOLYGON:
        return "MultiPolygon", [_decode_shape(stream)[1][0] for _ in range(count)]
    if type_code == POLYGON:
        return "Polygon", [[_decode_ring(stream, byte_order) for _ in range(count)]]
    raise ValueError(f"WKB type {type_code} is neither a Polygon nor a MultiPolygon.")


def _decode_ring(stream: io.BytesIO, byte_order: str) -> list:
    (num_vertices,) = struct.unpack(f"{byte_order}I", stream.read(4))
    return [
        list(vertex)
        for vertex in struct.iter_unpack(
            f"{byte_order}2d", stream.read(16 * num_vertices)
        )
    ]
