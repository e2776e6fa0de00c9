"""Utilities for releasing unused driver memory to the operating system.

Planning and running many steps leaves about 100 MB of live objects, but the JVM retains several times as much: heap
space that grew to hold garbage, and freed native memory that the C allocator still holds.
"""

import time
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# Cooldown after a release, as a multiple of its duration. This bounds the overhead regardless of heap size.
_PAUSE = 20

_next_release = float("-inf")


def release_unused(spark: SparkSession) -> None:
    """Release unused driver JVM memory, unless the cooldown is still active. Does not change any configuration."""
    global _next_release
    start_time = time.monotonic()
    if start_time < _next_release:
        return
    # Not every JVM supports these commands, and the second exists only on Linux.
    with suppress(Py4JError):
        run_in_jvm(spark, "gcRun")
        run_in_jvm(spark, "systemTrimNativeHeap")
    end_time = time.monotonic()
    _next_release = end_time + _PAUSE * (end_time - start_time)


def run_in_jvm(spark: SparkSession, command: str) -> str:
    """Run a ``jcmd``-style diagnostic command inside the driver JVM and return its output."""
    gateway = spark.sparkContext._gateway
    java, javax = gateway.jvm.java, gateway.jvm.javax
    arguments = gateway.new_array(java.lang.Object, 4)
    arguments[0], arguments[1] = (
        javax.management.ObjectName("com.sun.management:type=DiagnosticCommand"),
        command,
    )
    # The implementation class is inaccessible to Py4J, so look up the method on the interface.
    methods = java.lang.Class.forName(
        "javax.management.MBeanServerConnection"
    ).getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    return invoke.invoke(
        java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )
