import pytest

from lottoflow.plans import risk_followups as U
from lottoflow.plans import risk_queries as Q
from tests.compare import assert_same, duck

CASES = [
    (Q.player_profile_join, Q.PLAYER_PROFILE_JOIN_SQL, 1),
    (Q.player_feature_levels, Q.PLAYER_FEATURE_LEVELS_SQL, 1),
    (Q.risk_label_build, Q.RISK_LABEL_BUILD_SQL, 1),
    (Q.risk_label_max_rule, Q.RISK_LABEL_MAX_RULE_SQL, 1),
    (Q.risk_train_split, Q.RISK_TRAIN_SPLIT_SQL, 1),
    (Q.gender_frequency_index, Q.GENDER_FREQUENCY_INDEX_SQL, 1),
    (Q.risk_feature_scaling, Q.RISK_FEATURE_SCALING_SQL, 1),
    (Q.streak_replay, Q.STREAK_REPLAY_SQL, 1),
    (Q.latest_status_per_account, Q.LATEST_STATUS_PER_ACCOUNT_SQL, 1),
    (Q.streak_incremental_update, Q.STREAK_INCREMENTAL_UPDATE_SQL, 1),
    (Q.streak_state_history, Q.STREAK_STATE_HISTORY_SQL, 2),
    (U.risk_outreach_list, U.RISK_OUTREACH_LIST_SQL, 1),
    (U.player_join_audit, U.PLAYER_JOIN_AUDIT_SQL, 1),
    (U.risk_model_changeover, U.RISK_MODEL_CHANGEOVER_SQL, 1),
    (U.risk_money_share, U.RISK_MONEY_SHARE_SQL, 2),
    (U.heavy_spell_survival, U.HEAVY_SPELL_SURVIVAL_SQL, 2),
    (Q.province_level_counts, Q.PROVINCE_LEVEL_COUNTS_SQL, 2),
    (Q.province_alert_counts, Q.PROVINCE_ALERT_COUNTS_SQL, 1),
    (Q.province_daily_trend, Q.PROVINCE_DAILY_TREND_SQL, 2),
    (Q.risk_level_transitions, Q.RISK_LEVEL_TRANSITIONS_SQL, 4),
    (Q.account_range_sample, Q.ACCOUNT_RANGE_SAMPLE_SQL, 1),
    (Q.model_registry_serials, Q.MODEL_REGISTRY_SERIALS_SQL, 1),
    (Q.latest_classifier_model, Q.LATEST_CLASSIFIER_MODEL_SQL, 1),
    (Q.risk_confusion_counts, Q.RISK_CONFUSION_COUNTS_SQL, 1),
    (Q.risk_prediction_agreement, Q.RISK_PREDICTION_AGREEMENT_SQL, 1),
    (Q.risk_class_report, Q.RISK_CLASS_REPORT_SQL, 1),
    (Q.risk_log_compact, Q.RISK_LOG_COMPACT_SQL, 1),
]


@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, keys):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql, rel=1e-9, abs_=1e-9, sort_cols=keys)
