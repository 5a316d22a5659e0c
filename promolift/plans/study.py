"""The end-to-end study pipeline, from the three inputs to four saved tables and two saved classifiers."""

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from promolift.boosting.training import Execution
from promolift.models import classifiers
from promolift.models.classifiers import ParamGrid
from promolift.models.learners import BoostedClassifier, Learner, LogisticClassifier
from promolift.operators.lift import offer_impact
from promolift.operators.offers import MODEL_VOCABULARY, encode_offers
from promolift.operators.outliers import cap_outliers
from promolift.operators.training_table import LIFT_THRESHOLD, model_table
from promolift.plans.members import save_clean_profiles
from promolift.schemas import MEASURE_COLUMNS
from promolift.session import run_concurrently
from promolift.sources.inputs import Inputs
from promolift.sources.saved import ModelStore, TableStore
from promolift.sources.tables import create_small_dataframe

IMPACT, PROFILES, CAPPED, MODEL_TABLE, BOOSTED, LOGISTIC = STAGES = (
    "offer_impact",
    "clean_profiles",
    "cap_impact_outliers",
    "model_table",
    "train_boosted_classifier",
    "train_logistic_classifier",
)

# Stages in the same group are independent and run concurrently.
_STAGE_GROUPS = ((IMPACT, PROFILES), (CAPPED,), (MODEL_TABLE,), (BOOSTED, LOGISTIC))


@dataclass(frozen=True)
class StudyPipeline:
    """A resumable pipeline. Each stage saves its result and lineage metadata under ``<output>/<stage>``.

    A run reuses any stage whose lineage is unchanged, so it resumes where an earlier run stopped. A
    stage is rebuilt if it never finished, its settings changed, or an upstream stage was rebuilt.
    Input data modified in place is not detected: list the stage in ``force`` to rebuild it.
    With a ``grid``, the boosted classifier is tuned. Its grid search and training also resume from checkpoints.
    """

    spark: SparkSession
    inputs: Inputs
    output: str
    as_of: date
    threshold: float = LIFT_THRESHOLD
    boosted: BoostedClassifier = BoostedClassifier()
    grid: ParamGrid | None = None
    logistic: LogisticClassifier = LogisticClassifier()

    def run(
        self, force: Collection[str] = (), stop_after: str = STAGES[-1]
    ) -> DataFrame:
        """Run or reuse each stage through ``stop_after`` and return one report row per stage."""
        if unknown := {*force, stop_after} - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
        selected_stages = STAGES[: STAGES.index(stop_after) + 1]
        report = []
        for group in _STAGE_GROUPS:
            jobs = (
                partial(self._finish, stage, stage in force)
                for stage in group
                if stage in selected_stages
            )
            report += run_concurrently(self.spark, *jobs)
        schema = "stage string, stage_no int, reused boolean, row_count bigint, test_accuracy double"
        return create_small_dataframe(self.spark, report, schema)

    def result(self, stage: str) -> TableStore | ModelStore:
        store_cls = ModelStore if stage in (BOOSTED, LOGISTIC) else TableStore
        return store_cls(self.spark, f"{self.output}/{stage}")

    def _recipe(self, stage: str) -> tuple[Callable, tuple[str, ...], list]:
        """Return a stage's build function, its upstream stages, and the settings its result depends on."""
        inputs = self.inputs
        grid = {name: list(values) for name, values in (self.grid or {}).items()}
        return {
            IMPACT: (self._impact, (), [inputs.transcript, inputs.portfolio]),
            PROFILES: (self._profiles, (), [inputs.profiles, self.as_of.isoformat()]),
            CAPPED: (self._capped, (IMPACT,), []),
            MODEL_TABLE: (
                self._model_table,
                (CAPPED, PROFILES),
                [inputs.portfolio, self.threshold],
            ),
            BOOSTED: (
                partial(self._classifier, self.boosted, self.grid),
                (MODEL_TABLE,),
                [asdict(self.boosted), grid],
            ),
            LOGISTIC: (
                partial(self._classifier, self.logistic, None),
                (MODEL_TABLE,),
                [asdict(self.logistic)],
            ),
        }[stage]

    def _finish(self, stage: str, forced: bool) -> tuple:
        build, dependencies, settings = self._recipe(stage)
        lineage = {
            "settings": settings,
            "versions": [
                self.result(dependency).latest().number for dependency in dependencies
            ],
        }
        store = self.result(stage)
        reused = not forced and store.note("made_from") == lineage
        if not reused:
            build(store, made_from=lineage)
        row_count = (
            store.note("row_count")
            if isinstance(store, ModelStore)
            else store.load().count()
        )
        return (
            stage,
            STAGES.index(stage) + 1,
            reused,
            row_count,
            store.note("test_accuracy"),
        )

    def _impact(self, table: TableStore, **metadata) -> None:
        transcript = self.inputs.read_transcript(self.spark)
        portfolio = self.inputs.read_portfolio(self.spark)
        table.save(offer_impact(transcript, portfolio), **metadata)

    def _profiles(self, table: TableStore, **metadata) -> None:
        save_clean_profiles(
            self.inputs.read_profiles(self.spark), table, self.as_of, **metadata
        )

    def _capped(self, table: TableStore, **metadata) -> None:
        table.save(
            cap_outliers(self.result(IMPACT).load(), MEASURE_COLUMNS), **metadata
        )

    def _model_table(self, table: TableStore, **metadata) -> None:
        offers = encode_offers(self.inputs.read_portfolio(self.spark), MODEL_VOCABULARY)
        impact = self.result(CAPPED).load()
        members = self.result(PROFILES).load()
        table.save(model_table(impact, members, offers, self.threshold), **metadata)

    def _classifier(
        self, learner: Learner, grid: ParamGrid | None, store: ModelStore, **metadata
    ) -> None:
        split_data = classifiers.split_rows(self.result(MODEL_TABLE).load())
        # Key checkpoints by the model version being replaced, so that a forced stage retrains from scratch.
        previous_version = store.latest().number if store.exists() else 0
        execution = Execution(
            progress=f"{store.location}/progress/after-{previous_version}"
        )
        classifiers.load_or_train(
            split_data,
            learner,
            store.location,
            True,
            grid,
            notes=metadata,
            execution=execution,
        )
