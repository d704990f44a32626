"""Full refresh: rebuild staging, the profile, the star schema and the marts from the exports."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.load import write_staging
from tillroll.plans.marts import MART_VIEWS, record_source_state, write_marts
from tillroll.plans.migrate import write_star
from tillroll.plans.profile import write_profile
from tillroll.profiling.reports import register_live_view
from tillroll.schemas import STAGING_TABLE
from tillroll.sources.store import publishing
from tillroll.sources.tables import (
    fingerprint_files,
    read_release_star,
    fingerprint_star,
)


def refresh(spark: SparkSession, export_folder: str, output_folder: str) -> DataFrame:
    """Rebuild all tables from the exports, publish them atomically, and return the segment summary.

    If a stage fails, downstream stages are skipped and the previous release stays in place. If the
    exports are unchanged, the next run resumes from the failed stage.
    """
    run_id = fingerprint_files(spark, export_folder)
    with publishing(spark, output_folder) as draft:
        draft.once(run_id, "load", lambda stage: write_staging(stage, export_folder))
        staging = draft.read(STAGING_TABLE)
        draft.once(run_id, "profile", lambda stage: write_profile(stage, staging))
        draft.once(run_id, "migrate", lambda stage: write_star(stage, staging, run_id))
        draft.once(
            run_id, "marts", lambda stage: write_marts(stage, read_release_star(stage))
        )
        record_source_state(draft, fingerprint_star(draft))
    register_live_view(staging)
    draft.create_views(*MART_VIEWS)
    return draft.read("rfm_segment_summary")
