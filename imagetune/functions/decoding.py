"""Decode a binary column of image files inside the executor JVM.

Spark's ``image`` data source decodes with ``javax.imageio``, but only reads files from a directory. A small
Java UDF applies the same decoders to a binary column, so images in tables and streams are decoded
where they are read, without being extracted to files or sent to Python.
"""

from __future__ import annotations

import functools
import threading
import weakref
from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, contains, lit, startswith, when

from imagetune import session

# Magic bytes for each supported format, and the trailing chunk of a complete PNG file.
JPEG_SIGNATURE = b"\xff\xd8\xff"
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
BMP_SIGNATURE = b"BM"
PNG_END = b"IEND\xaeB`\x82"

_FUNCTION_NAME = "imagetune_decode_picture"
_jar_by_context = weakref.WeakKeyDictionary()
_registered_sessions = weakref.WeakSet()
_registration_lock = threading.Lock()


def detect_image_format(content: Column) -> Column:
    """Return ``jpeg``, ``png`` or ``bmp`` based on the magic bytes, or null for any other format."""
    return (
        when(startswith(content, lit(JPEG_SIGNATURE)), "jpeg")
        .when(startswith(content, lit(PNG_SIGNATURE)), "png")
        .when(startswith(content, lit(BMP_SIGNATURE)), "bmp")
    )


def decode(spark: SparkSession, content: Column) -> Column:
    """Decode image bytes to ``struct<height, width, nchannels, data>``, or null if invalid or truncated.

    ``data`` is null if the decoded pixels exceed the 2 GB row size limit.
    """
    _register_udf(spark)
    image_format = detect_image_format(content)
    is_complete = (image_format != "png") | contains(content, lit(PNG_END))
    return call_function(_FUNCTION_NAME, content, when(is_complete, image_format))


def _register_udf(spark: SparkSession) -> None:
    with _registration_lock:
        if spark in _registered_sessions:
            return
        java_udf, class_files = _compile_udf(spark._jvm)
        if spark.sparkContext not in _jar_by_context:
            _jar_by_context[spark.sparkContext] = session.write_shared_archive(
                spark, "imagetune-decoder.jar", class_files
            )
        spark.sql(f'ADD JAR "{_jar_by_context[spark.sparkContext]}"')
        java_udf.register(spark._jsparkSession, _FUNCTION_NAME)
        _registered_sessions.add(spark)


@functools.cache
def _compile_udf(jvm):
    """Return the compiled UDF and its class files. Janino ships with Spark, so no JDK or build step is needed."""
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(__package__).joinpath("DecodePicture.java").read_text()
    )
    class_files = {
        f"{name.replace('.', '/')}.class": bytecode
        for name, bytecode in compiler.getBytecodes().items()
    }
    return (
        compiler.getClassLoader().loadClass("imagetune.DecodePicture").newInstance(),
        class_files,
    )
