"""Name of every job to its function of ``(spark, data_dir)``, for command-line runs and tests."""

from __future__ import annotations

from . import audit_jobs, encode_jobs, metric_jobs, prepare_jobs

JOBS = {
    name: getattr(prepare_jobs, name)
    for name in [
        "select_variant", "offset_ids", "offset_ids_safe", "augment_with_paraphrases",
        "id_collision_report", "split_question", "index_questions", "attach_question",
        "compose_text", "split_per_group", "append_train_only", "order_by_first_seen",
        "prepare_corpus", "prepare_corpus_safe_ids", "class_balance", "encode_axis_label",
        "encode_all_axes", "label_balance_by_axis", "label_share_by_question",
        "respondent_split_summary",
    ]
}
JOBS.update({
    name: getattr(metric_jobs, name)
    for name in [
        "accuracy_and_loss", "roc_auc", "roc_auc_margin", "roc_auc_approx", "batch_metrics",
        "epoch_metrics", "epoch_metrics_pooled", "epoch_metric_deltas", "best_epoch",
        "argmax_predictions", "confusion_counts", "single_class_batches", "metrics_by_variant",
        "validate_scores", "question_metrics", "paraphrase_agreement",
        "respondent_vote_accuracy", "tune_threshold", "test_leakage", "persistent_errors",
    ]
})
JOBS.update({
    name: getattr(audit_jobs, name)
    for name in [
        "dedupe_answers", "repair_codes", "words_by_class", "mbti_code_audit", "respondent_label_conflicts", "question_sheet_audit",
        "respondent_size_histogram", "question_answer_counts", "respondent_completeness",
        "answer_length_by_question",
        "paraphrase_overlap", "shared_answer_texts", "late_loads", "top_respondents",
        "approx_daily_respondents", "ingest_answers", "validation_report", "merge_answer_loads",
    ]
})
JOBS.update({
    name: getattr(encode_jobs, name)
    for name in [
        "validate_vocab", "tokenize_corpus", "pad_sequences", "truncate_sequences", "padding_waste",
        "token_length_stats", "token_length_quantiles", "unknown_token_rate", "oov_words",
        "build_examples", "assign_batches",
    ]
})
