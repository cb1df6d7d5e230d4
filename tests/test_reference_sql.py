"""Every query with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from vitalscope.plans import audits as A
from vitalscope.plans import audits_sql as AS
from vitalscope.plans import diagnostics as D
from vitalscope.plans import diagnostics_sql as DS
from vitalscope.plans import extraction as X
from vitalscope.plans import extraction_sql as XS
from vitalscope.plans import features as Fe
from vitalscope.plans import features_sql as FS
from vitalscope.plans import quality as Q
from vitalscope.plans import scoring as S
from vitalscope.plans import scoring_sql as SS
from vitalscope.streaming import ingest as I
from vitalscope.streaming import ingest_sql as IS

from .compare import assert_same, duck

CASES = {
    "scan_vitals": (X.run_scan_vitals, XS.SCAN_VITALS_SQL),
    "scan_labs": (X.run_scan_labs, XS.SCAN_LABS_SQL),
    "scan_admissions": (X.run_scan_admissions, XS.SCAN_ADMISSIONS_SQL),
    "cohort_semijoin": (X.run_cohort_semijoin, XS.COHORT_SEMIJOIN_SQL),
    "label_match_items": (X.run_label_match_items, XS.LABEL_MATCH_ITEMS_SQL),
    "procedure_time": (X.run_procedure_time, XS.PROCEDURE_TIME_SQL),
    "reference_times": (X.run_reference_times, XS.REFERENCE_TIMES_SQL),
    "anchor_rule_check": (X.run_anchor_rule_check, XS.ANCHOR_RULE_CHECK_SQL),
    "lookback_measurements": (X.run_lookback_measurements, XS.LOOKBACK_MEASUREMENTS_SQL),
    "extract_summary": (X.run_extract_summary, XS.EXTRACT_SUMMARY_SQL),
    "item_to_variable": (X.run_item_to_variable, XS.ITEM_TO_VARIABLE_SQL),
    "distinct_keys": (X.run_distinct_keys, XS.DISTINCT_KEYS_SQL),
    "cohort_build": (Q.run_cohort_build, XS.COHORT_BUILD_SQL),
    "group_name": (Q.run_group_name, XS.GROUP_NAME_SQL),
    "drop_weak_label": (Q.run_drop_weak_label, XS.DROP_WEAK_LABEL_SQL),
    "class_balance": (Q.run_class_balance, XS.CLASS_BALANCE_SQL),
    "cohort_overlap_audit": (Q.run_cohort_overlap_audit, XS.COHORT_OVERLAP_AUDIT_SQL),
    "cohort_definition": (Q.run_cohort_definition, XS.COHORT_DEFINITION_SQL),
    "auroc": (S.run_auroc, SS.AUROC_SQL),
    "avg_precision": (S.run_avg_precision, SS.AVG_PRECISION_SQL),
    "roc_curve": (S.run_roc_curve, SS.ROC_CURVE_SQL),
    "pr_curve": (S.run_pr_curve, SS.PR_CURVE_SQL),
    "cumulative_confusion": (S.run_cumulative_confusion, SS.CUMULATIVE_CONFUSION_SQL),
    "midrank": (S.run_midrank, SS.MIDRANK_SQL),
    "confusion": (S.run_confusion, SS.CONFUSION_SQL),
    "threshold_metrics": (S.run_threshold_metrics, SS.THRESHOLD_METRICS_SQL),
    "best_threshold": (S.run_best_threshold, SS.BEST_THRESHOLD_SQL),
    "brier": (S.run_brier, SS.BRIER_SQL),
    "calibration_curve": (S.run_calibration_curve, SS.CALIBRATION_CURVE_SQL),
    "decision_curve": (S.run_decision_curve, SS.DECISION_CURVE_SQL),
    "soft_vote": (S.run_soft_vote, SS.SOFT_VOTE_SQL),
    "focal_loss": (S.run_focal_loss, SS.FOCAL_LOSS_SQL),
    "focal_grad_hess": (S.run_focal_grad_hess, SS.FOCAL_GRAD_HESS_SQL),
    "exemplar_cases": (S.run_exemplar_cases, SS.EXEMPLAR_CASES_SQL),
    "cv_detail_long": (S.run_cv_detail_long, SS.CV_DETAIL_LONG_SQL),
    "cv_summary": (S.run_cv_summary, SS.CV_SUMMARY_SQL),
    "blend_weight_search": (S.run_blend_weight_search, SS.BLEND_WEIGHT_SEARCH_SQL),
    "wide_derived": (Fe.run_wide_derived, FS.WIDE_DERIVED_SQL),
    "ts_skew": (Fe.run_ts_skew, FS.TS_SKEW_SQL),
    "ts_kurt": (Fe.run_ts_kurt, FS.TS_KURT_SQL),
    "ts_rmssd": (Fe.run_ts_rmssd, FS.TS_RMSSD_SQL),
    "ts_mad": (Fe.run_ts_mad, FS.TS_MAD_SQL),
    "ts_trend_tau": (Fe.run_ts_trend_tau, FS.TS_TREND_TAU_SQL),
    "ts_sampen": (Fe.run_ts_sampen, FS.TS_SAMPEN_SQL),
    "ts_windows": (Fe.run_ts_windows, FS.TS_WINDOWS_SQL),
    "oof_join": (D.run_oof_join, DS.OOF_JOIN_SQL),
    "normalised_importance": (D.run_normalised_importance, DS.NORMALISED_IMPORTANCE_SQL),
    "avg_importance": (D.run_avg_importance, DS.AVG_IMPORTANCE_SQL),
    "select_by_importance": (D.run_select_by_importance, DS.SELECT_BY_IMPORTANCE_SQL),
    "successive_diff": (Fe.run_successive_diff, FS.SUCCESSIVE_DIFF_SQL),
    "binned_stats": (Fe.run_binned_stats, FS.BINNED_STATS_SQL),
    "feature_table_profile": (Fe.run_feature_table_profile, FS.FEATURE_TABLE_PROFILE_SQL),
    "row_missing_rate": (Fe.run_row_missing_rate, FS.ROW_MISSING_RATE_SQL),
    "missing_summary": (Q.run_missing_summary, FS.MISSING_SUMMARY_SQL),
    "missing_summary_overall": (Q.run_missing_summary_overall, FS.MISSING_SUMMARY_OVERALL_SQL),
    "topk_missing": (Q.run_topk_missing, FS.TOPK_MISSING_SQL),
    "missing_exceeding": (Q.run_missing_exceeding, FS.MISSING_EXCEEDING_SQL),
    "removal_priority": (Q.run_removal_priority, FS.REMOVAL_PRIORITY_SQL),
    "greedy_removal": (Q.run_greedy_removal, FS.GREEDY_REMOVAL_SQL),
    "usable_features": (Q.run_usable_features, FS.USABLE_FEATURES_SQL),
    "preprocess_report": (Q.run_preprocess_report, FS.PREPROCESS_REPORT_SQL),
    "simple_impute_scale": (D.run_simple_impute_scale, FS.SIMPLE_IMPUTE_SCALE_SQL),
    "admissions_validate": (A.run_admissions_validate, AS.ADMISSIONS_VALIDATE_SQL),
    "lab_result_dedup": (A.run_lab_result_dedup, AS.LAB_RESULT_DEDUP_SQL),
    "lab_abnormal_rate": (A.run_lab_abnormal_rate, AS.LAB_ABNORMAL_RATE_SQL),
    "procedure_order_upsert": (A.run_procedure_order_upsert, AS.PROCEDURE_ORDER_UPSERT_SQL),
    "charting_gaps": (A.run_charting_gaps, AS.CHARTING_GAPS_SQL),
    "charting_volume": (A.run_charting_volume, AS.CHARTING_VOLUME_SQL),
    "late_arrival_report": (A.run_late_arrival_report, AS.LATE_ARRIVAL_REPORT_SQL),
    "cxr_labeler_agreement": (A.run_cxr_labeler_agreement, AS.CXR_LABELER_AGREEMENT_SQL),
    "chart_stream_ingest": (I.run_chart_stream_ingest, IS.CHART_STREAM_INGEST_SQL),
    "vitals_hourly_stream": (I.run_vitals_hourly_stream, IS.VITALS_HOURLY_STREAM_SQL),
    "lookback_stream": (I.run_lookback_stream, IS.LOOKBACK_STREAM_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, folder, con):
    run, sql = CASES[name]
    assert_same(run(spark, folder), con, sql)



# The smaller tables hold fewer controls than the removal floor, so the
# removal loop itself only runs on the larger tables.
@pytest.mark.parametrize("name", ["greedy_removal", "usable_features", "preprocess_report"])
def test_removal_loop_matches_reference_sql(name, spark, data_dir):
    run, sql = CASES[name]
    assert_same(run(spark, f"{data_dir}/sf0.1"), duck(f"{data_dir}/sf0.1"), sql)
