"""Parameter review: score all parameters, then write diagnostic tables for the selected ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from waferlytics.functions.weights import StatisticWeights
from waferlytics.operators.joins import join_lookup
from waferlytics.operators.partitioning import collect_distinct_values
from waferlytics.operators.scoring import (
    SUFFIX_WEIGHTS,
    top_parameters,
    with_score_rank,
)
from waferlytics.plans.scoring import ParameterStudy
from waferlytics.session import run_concurrently
from waferlytics.sources.files import Location


class ParameterReview:
    """A directory of Parquet tables that provide the data for review charts.

    ``scores`` ranks all parameters. For the selected ones, ``fits``, ``points`` and ``lines`` cover
    the raw view and the views with the chamber effect, the period effect and both removed.
    ``group_lines`` holds the raw fit lines per chamber and period. ``trends``, ``boxes``,
    ``outliers`` and ``anova`` include the response alongside the parameters.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def store(
        self,
        study: ParameterStudy,
        selection: Sequence[str | int] | None = None,
        weights: StatisticWeights = SUFFIX_WEIGHTS,
    ) -> None:
        """Write the review for parameters selected by name or score rank (default: score > 0.5)."""
        self._write("scores", with_score_rank(study.scores(weights)))
        names = self._names(selection)
        # If no parameters are selected, still write empty tables with the correct schema.
        substudy = ParameterStudy(
            study.table, study.roles, names or study.parameters[:1]
        )

        def write_table(name: str, df: DataFrame) -> None:
            self._write(name, df if names else df.limit(0))

        write_table("fits", substudy.drilldown())
        write_table("points", substudy.view_points())
        builders = {
            "lines": lambda: substudy.view_lines(self.read("fits")),
            "group_lines": substudy.fit_lines,
            "trends": substudy.trends,
            "boxes": substudy.boxes,
            "outliers": substudy.box_outliers,
            "anova": substudy.anova,
        }
        run_concurrently(
            self.folder.spark,
            lambda name: write_table(name, builders[name]()),
            builders,
        )

    def read(self, name: str) -> DataFrame:
        """Read a review table by name."""
        return self.folder.spark.read.parquet(str(self.folder / name))

    def marks(self) -> DataFrame:
        """Union the stored points and lines, labeled by ``mark``, and join the score rank."""
        points = self.read("points").withColumn("mark", lit("point"))
        lines = self.read("lines").withColumn("mark", lit("line"))
        ranks = self.read("scores").select("parameter", "score_rank")
        marks_df = points.unionByName(lines, allowMissingColumns=True)
        return join_lookup(marks_df, ranks, ["parameter"]).select(
            *("score_rank", "parameter", "view", "level", "mark", "point_no"),
            *("lot", "wafer_id", "group_name", "x", "y"),
        )

    def _names(self, selection: Sequence[str | int] | None) -> list[str]:
        scores = self.read("scores")
        if selection is None:
            return collect_distinct_values(top_parameters(scores), "parameter")
        names_by_rank = dict(scores.select("score_rank", "parameter").collect())
        names = {
            names_by_rank.get(name_or_rank, name_or_rank) for name_or_rank in selection
        }
        if unknown := names - set(names_by_rank.values()):
            raise ValueError(f"there is no parameter {unknown.pop()!r}")
        return sorted(names)

    def _write(self, name: str, df: DataFrame) -> None:
        df.write.parquet(str(self.folder / name))
