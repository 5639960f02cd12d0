"""Face image jobs: the long pixel matrix, principal components ("eigenfaces"), their
50 by 50 grids, and the projection of every image onto them.

The covariance of the 2,500 pixels is aggregated across the cluster, and only the 2,500
by 2,500 matrix (fixed by the image size, not by the number of images) is decomposed on
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.models.components import FEW_ROWS, matrices, principal_components
from tablelab.operators.similar import nearest_others
from tablelab.session import checkpointed, run_dir, session_settings
from tablelab.sources.tables import load
from tablelab.sources.text import read_matrix

WIDTH = 50
HEIGHT = 50
PIXELS = WIDTH * HEIGHT
COMPONENTS = 10


def face_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per image and pixel: position in the list and grey level."""
    faces = load(spark, data_dir, "face_images").where(F.col("pixels").isNotNull())
    return faces.select("image_id", F.posexplode("pixels").alias("pixel_index", "value")).select(
        "image_id", F.col("pixel_index").cast("int"), F.col("value").cast("int")
    )


def usable_images(spark: SparkSession, data_dir: str) -> DataFrame:
    faces = load(spark, data_dir, "face_images").select("image_id", "pixels")
    full = F.col("pixels").isNotNull() & (F.size("pixels") == PIXELS)
    return faces.where(full & ~F.exists("pixels", lambda x: x.isNull()))


def fit_components(images: DataFrame, k: int = COMPONENTS):
    """Mean image and the ``k`` leading components of the usable images."""
    return principal_components(images, "pixels", k)


def loadings_frame(spark: SparkSession, pc: np.ndarray) -> DataFrame:
    """The (pixel_index, component, loading) rows of a component matrix.

    The matrix is a fitted model of fixed size (pixels x components), not data.
    """
    rows = [(int(i), int(j), float(pc[i, j])) for i in range(pc.shape[0]) for j in range(pc.shape[1])]
    return spark.createDataFrame(rows, "pixel_index int, component int, loading double")


def write_matrix_text(df: DataFrame, path: str, components: int = COMPONENTS) -> None:
    """Write the loading matrix as comma-separated text: one pixel per line, in pixel
    order, its components in order."""
    wide = df.groupBy("pixel_index").agg(
        F.array_sort(F.collect_list(F.struct("component", "loading"))).alias("c")
    )
    line = F.array_join(F.transform("c", lambda s: F.format_string("%.17g", s["loading"])), ",")
    wide.orderBy("pixel_index").select(line.alias("value")).coalesce(1).write.mode(
        "errorifexists"
    ).text(path)


def face_component_loadings(
    spark: SparkSession, data_dir: str, matrix_to: str | None = None
) -> DataFrame:
    """The ten leading principal components as a pixel-by-component loading matrix,
    also written as comma-separated text."""
    _, pc = fit_components(usable_images(spark, data_dir))
    out = loadings_frame(spark, pc)
    write_matrix_text(out, matrix_to or run_dir(spark, "face_components"))
    return out


def eigenface_grids(spark: SparkSession, data_dir: str, matrix_to: str | None = None) -> DataFrame:
    """Each component laid out row by row as a 50 by 50 grid.

    The grids come from the component matrix as written, like those of any saved matrix.
    """
    matrix_to = matrix_to or run_dir(spark, "face_components")
    face_component_loadings(spark, data_dir, matrix_to)
    loadings = read_matrix(spark, matrix_to).toDF("pixel_index", "component", "loading")
    return to_grid(loadings, WIDTH)


def to_grid(loadings: DataFrame, width: int) -> DataFrame:
    """(component, y, x, value) from (pixel_index, component, loading), row-major."""
    return loadings.select(
        F.col("component").cast("int"),
        F.floor(F.col("pixel_index") / width).cast("int").alias("y"),
        (F.col("pixel_index") % width).cast("int").alias("x"),
        F.col("loading").alias("value"),
    )


def project(images: DataFrame, mean: np.ndarray, pc: np.ndarray) -> DataFrame:
    """(image_id, component, score): each image minus the mean, times each component.

    Arrow batches of images are multiplied with NumPy; the mean and the components travel
    with the function (their size is fixed by the image size). The scores are saved at once,
    while Spark hands over few images at a time.
    """
    k = pc.shape[1]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in matrices(batches, "pixels"):
            s = (x - mean) @ pc
            yield pa.RecordBatch.from_pydict({
                "image_id": np.repeat(part["image_id"].to_numpy(), k),
                "component": np.tile(np.arange(k, dtype=np.int32), len(x)),
                "score": s.reshape(-1),
            })

    with session_settings(images.sparkSession, FEW_ROWS):
        return checkpointed(images.mapInArrow(scores, "image_id bigint, component int, score double"))


def face_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every usable image on the ten components, after centring on the mean."""
    images = usable_images(spark, data_dir)
    mean, pc = fit_components(images)
    return project(images, mean, pc)


def face_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar other image of every usable image, and whether it shows the same person.

    Images are compared by their scores on the ten components. Scores of equal images may
    differ in the last digits, so distances below 0.001 count as 0.
    """
    scores = face_projections(spark, data_dir).groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("component", F.round("score", 9).alias("score")))).alias("s")
    )
    near = nearest_others(
        scores.select(F.col("image_id").alias("id"), F.col("s.score").alias("point")), equal_below=0.001
    )
    persons = load(spark, data_dir, "face_images").select("image_id", "person")
    matched = persons.toDF("matched_image_id", "matched_person")
    return (
        near.toDF("image_id", "matched_image_id", "distance")
        .join(persons, "image_id")
        .join(matched, "matched_image_id", "left")
        .select(
            "image_id",
            "person",
            "matched_image_id",
            "matched_person",
            "distance",
            (F.col("person") == F.col("matched_person")).alias("same_person"),
        )
    )


# DuckDB statement for tests.
FACE_MATRIX_CELLS_SQL = """
SELECT image_id, (i - 1)::INTEGER AS pixel_index, pixels[i]::INTEGER AS value
FROM face_images, range(1, len(pixels) + 1) t(i) WHERE pixels IS NOT NULL
"""
