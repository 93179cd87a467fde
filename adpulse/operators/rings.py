"""Rings of devices that share several client addresses: the dense core of the graph of devices and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.components import component_stars


def dense_core(edges: DataFrame, k: int) -> DataFrame:
    """The edges (device_key, ip, ...) of the largest part in which every device and address has ``k`` neighbours.

    Devices and addresses with fewer are peeled off until none is left.  Each round is checkpointed.
    """
    left, before = edges.checkpoint(), -1
    while (now := left.count()) != before:
        before = now
        for side in ("device_key", "ip"):
            enough = left.groupBy(side).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
            left = left.join(enough.select(side), side, "left_semi")
        left = left.checkpoint()
    return left


def device_rings(touches: DataFrame, k: int = 2) -> DataFrame:
    """(device_key, ring, ring_devices, ring_addresses, addresses, exposures, clicks) for each device of the core.

    ``touches`` has (device_key, ip, exposures, clicks), one row per pair.  A ring is a connected part of the
    core, named by its smallest device key.
    """
    core = dense_core(touches, k)
    device, address = F.concat(F.lit("d"), "device_key"), F.concat(F.lit("a"), "ip")
    stars = component_stars(core.select(device.alias("src"), address.alias("dst")))
    # Addresses sort before devices, so an address names each part.
    part = core.join(stars.select(F.col("src").alias("_device"), F.col("dst").alias("part")), device == F.col("_device"))
    devices = part.groupBy("part", "device_key").agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks")
    )
    rings = devices.groupBy("part").agg(F.min("device_key").alias("ring"), F.count(F.lit(1)).alias("ring_devices"))
    sizes = part.select("part", "ip").distinct().groupBy("part").agg(F.count(F.lit(1)).alias("ring_addresses"))
    return devices.join(rings, "part").join(sizes, "part").select(
        "device_key", "ring", "ring_devices", "ring_addresses", "addresses", "exposures", "clicks"
    )
