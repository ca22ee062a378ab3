"""How the 13 Gold models depend on one another."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from plantlake.models import dimensions, facts, features, staging
from plantlake.quality.rules import build_standard_rules
from plantlake.quality.verdicts import select_valid_rows
from plantlake.runs import DEFAULT_RUN, Run
from plantlake.schemas import (
    CHANGEOVERS,
    ORDERS,
    PROGRESS,
    READINGS,
    SCRAP,
    STOPS,
    Sheet,
)
from plantlake.session import materialize
from plantlake.sources.extract import Extract

# Each model and the layer of the warehouse that it is published in.
LAYERS = {
    "stg_realisations": "gold_staging",
    "stg_arrets": "gold_staging",
    "stg_cadences": "gold_staging",
    "stg_rebuts": "gold_staging",
    "int_production_cadence": "gold_intermediate",
    "dim_machine": "gold",
    "dim_produit": "gold",
    "dim_motif_arret": "gold",
    "dim_temps": "gold",
    "fact_production": "gold",
    "fact_arrets": "gold",
    "fact_rebuts": "gold",
    "production_features": "gold_ml",
}

# The dimensions, facts and features that users query. The other models only prepare them.
MARTS = tuple(model for model, layer in LAYERS.items() if layer in ("gold", "gold_ml"))


def _model(define: Callable[[StarSchema], DataFrame]) -> cached_property[DataFrame]:
    @wraps(define)
    def published(star: StarSchema) -> DataFrame:
        return star.publish(define.__name__, define(star))

    return cached_property(published)


class StarSchema:
    """The models over a set of validated tables, each defined when it is first used.

    ``publish`` receives each model's name and rows, and returns what later models read: the same
    rows to stay lazy, or the table that it wrote them to.
    """

    def __init__(
        self,
        validated: Callable[[Sheet], DataFrame],
        publish: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows,
    ) -> None:
        self.validated = validated
        self.publish = publish

    def __getitem__(self, model: str) -> DataFrame:
        if model not in LAYERS:
            raise KeyError(model)
        return getattr(self, model)

    @_model
    def stg_realisations(self) -> DataFrame:
        return staging.get_current_orders(self.validated(ORDERS))

    @_model
    def stg_arrets(self) -> DataFrame:
        return staging.stage_stops(self.validated(STOPS))

    @_model
    def stg_cadences(self) -> DataFrame:
        return staging.stage_readings(self.validated(READINGS))

    @_model
    def stg_rebuts(self) -> DataFrame:
        return staging.stage_scrap(self.validated(SCRAP))

    @property
    def progress_reports(self) -> DataFrame:
        """Read by audits only, so it is no published model."""
        return staging.progress_reports(self.validated(PROGRESS))

    @property
    def changeovers(self) -> DataFrame:
        """Read by reports only, so it is no published model."""
        return staging.changeovers(self.validated(CHANGEOVERS))

    @_model
    def int_production_cadence(self) -> DataFrame:
        return staging.enrich_orders_with_oee(self.stg_realisations, self.stg_cadences)

    @_model
    def dim_machine(self) -> DataFrame:
        return dimensions.build_dim_machine(self.stg_realisations, self.stg_arrets)

    @_model
    def dim_produit(self) -> DataFrame:
        return dimensions.build_dim_product(self.stg_realisations)

    @_model
    def dim_motif_arret(self) -> DataFrame:
        return dimensions.build_dim_stop_reason(self.stg_arrets)

    @_model
    def dim_temps(self) -> DataFrame:
        return dimensions.build_dim_date(self.stg_realisations, self.stg_arrets)

    @_model
    def fact_production(self) -> DataFrame:
        return facts.build_production_fact(
            self.int_production_cadence, self.dim_produit
        )

    @_model
    def fact_arrets(self) -> DataFrame:
        return facts.build_stop_fact(self.stg_arrets)

    @_model
    def fact_rebuts(self) -> DataFrame:
        return facts.build_scrap_fact(
            self.stg_rebuts, self.stg_realisations, self.dim_produit, self.dim_temps
        )

    @_model
    def production_features(self) -> DataFrame:
        losses = features.aggregate_order_losses(self.stg_arrets, self.stg_rebuts)
        return features.production_features(
            self.fact_production, self.dim_machine, self.dim_produit, losses
        )

    @property
    def features_of_orders(self) -> DataFrame:
        """The same rows with fewer shuffles, for when the production fact is not stored."""
        losses = features.aggregate_order_losses(self.stg_arrets, self.stg_rebuts)
        return features.features_of_orders(
            self.int_production_cadence, self.dim_machine, self.dim_produit, losses
        )


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    *,
    loaded_before: datetime | None = None,
    compute_once: Collection[str] = (),
) -> StarSchema:
    """The models over an extract, validated on the fly.

    Models named in ``compute_once`` are written to scratch space, for queries that read them often.
    """
    extract = Extract(spark, data_dir)
    rules = build_standard_rules(run.now)
    return StarSchema(
        lambda sheet: select_valid_rows(
            extract.bronze(sheet, loaded_before), rules[sheet], run
        ),
        lambda name, rows: materialize(rows) if name in compute_once else rows,
    )
