"""Every job with a reference query returns the same rows as that query.

Run on the smallest table set and on the set with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from tradepanel.plans import agreements, analytics, audits, concordance, datasets, publishing, tariff_studies, tariffs
from tradepanel.plans.reference_sql import REFERENCE_SQL
from tradepanel.streaming import changes

JOBS = {
    "agreement_panel": publishing.agreement_panel_job,
    "agreement_checkpoint": publishing.agreement_checkpoint_job,
    "tariff_panel": publishing.tariff_panel_job,
    "tariff_ingest": publishing.tariff_ingest_job,
    "tariff_rejects": publishing.tariff_rejects_job,
    "tariff_panel_retarget": publishing.tariff_panel_retarget_job,
    "harmonize_products": tariffs.harmonize_products_job,
    "concordance_long": tariffs.concordance_long_job,
    "reporter_universe": tariffs.reporter_universe_job,
    "reporter_audit": tariffs.reporter_audit_job,
    "resolve_country": agreements.resolve_country_job,
    "ascii_fold": agreements.ascii_fold_job,
    "unresolved_countries": agreements.unresolved_countries_job,
    "unresolved_name_suggestions": agreements.unresolved_name_suggestions_job,
    "alias_usage": agreements.alias_usage_job,
    "agreement_panel_symmetric": agreements.agreement_panel_symmetric_job,
    "agreement_yearly_totals": agreements.agreement_yearly_totals_job,
    "dyad_flag_conflicts": agreements.dyad_flag_conflicts_job,
    "rta_partner_counts": agreements.rta_partner_counts_job,
    "agreement_spells": agreements.agreement_spells_job,
    "agreement_changes": agreements.agreement_changes_job,
    "agreement_changes_stream": changes.agreement_changes_stream_job,
    "fix_iso_codes": audits.fix_iso_codes_job,
    "reporter_from_filename": audits.reporter_from_filename_job,
    "file_inventory": audits.file_inventory_job,
    "superseded_members": audits.superseded_members_job,
    "repeated_raw_lines": audits.repeated_raw_lines_job,
    "numeric_parse_audit": audits.numeric_parse_audit_job,
    "product_code_audit": audits.product_code_audit_job,
    "reporter_code_mismatch": audits.reporter_code_mismatch_job,
    "revision_inventory": audits.revision_inventory_job,
    "panel_lineage": audits.panel_lineage_job,
    "first_n_files": audits.first_n_files_job,
    "tariff_line_lookup": audits.tariff_line_lookup_job,
    "unmatched_products": audits.unmatched_products_job,
    "tariff_duplicate_keys": audits.tariff_duplicate_keys_job,
    "concordance_unpivot": concordance.concordance_unpivot_job,
    "concordance_quality": concordance.concordance_quality_job,
    "concordance_fan_in": concordance.concordance_fan_in_job,
    "fan_in_sources": concordance.fan_in_sources_job,
    "concordance_first_per_source": concordance.concordance_first_per_source_job,
    "reporter_year_tariff_summary": analytics.reporter_year_tariff_summary_job,
    "chapter_tariff_profile": analytics.chapter_tariff_profile_job,
    "tariff_change_yoy": analytics.tariff_change_yoy_job,
    "reporter_year_coverage": analytics.reporter_year_coverage_job,
    "tariff_rta_panel": analytics.tariff_rta_panel_job,
    "rta_trade_share": analytics.rta_trade_share_job,
    "tariff_series_filled": datasets.tariff_series_filled_job,
    "gravity_dataset": datasets.gravity_dataset_job,
    "tariff_panel_release_diff": datasets.tariff_release_diff_job,
    "tariff_panel_hive_layout": publishing.tariff_panel_hive_layout_job,
    "agreement_panel_hive_layout": publishing.agreement_panel_hive_layout_job,
    "tariff_schedule_similarity": tariff_studies.tariff_schedule_similarity_job,
    "agreement_duty_savings": tariff_studies.agreement_duty_savings_job,
}


def test_every_reference_query_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, table_set, name):
    tables_dir = os.path.join(data_root, table_set)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {table_set} tables")
    assert_same_rows(JOBS[name](spark, tables_dir), REFERENCE_SQL[name], tables_dir)
