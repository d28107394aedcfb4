"""Declared schemas of the input tables, as Spark DDL.

Jobs read with these schemas instead of inferring them: the reader then
never samples files, a drifted file fails loudly, and timestamps stored
without a zone load as ``timestamp`` in the session's UTC zone.
"""

from __future__ import annotations

FILTER_MAP = "map<string,array<string>>"

SCHEMAS: dict[str, str] = {
    "bulletins": (
        "psirt_id bigint, advisory_id string, severity_level_name string, headline_name string, "
        "summary_text string, cve_id string, cvss_score double, publish_date string, "
        "revised_date string, alert_status_cd string, psirt_url_text string"
    ),
    "notice_bulletins": (
        "field_notice_id bigint, name string, content string, impact_rating string, "
        "publish_date timestamp, revised_date timestamp"
    ),
    "assessment": (
        "assessment_id string, platform_account_id string, assessment_name string, "
        "assessment_status string, assessment_description string, assessment_category string, "
        "assessment_tags string, is_active boolean, created_date timestamp, created_by string, "
        "modified_at timestamp, modified_by string, version int, owner_id string, owner_name string"
    ),
    "column_catalog": (
        "catalog string, table_name string, ordinal_position int, column_name string, "
        "data_type string, is_nullable string"
    ),
    "assets": (
        "id string, instance_id int, serial_number string, platform_account_id string, "
        "parent_id string, asset_type string, equipment_type string, product_family string, "
        "product_id string, product_name string, product_type string, hostname string, "
        "ip_address string, tags array<string>, role string, software_version string, "
        "software_type string, service_level int, location string, importance string, "
        "coverage_status string, connectivity string, telemetry_status string, data_source string, "
        "partner_name string, business_entity string, last_date_of_support timestamp, "
        "coverage_end_date timestamp, warranty_end_date timestamp, "
        "mss_extended_support_end_date timestamp, last_signal_date timestamp, "
        "last_signal_type string, list_price double, created_at timestamp, updated_at timestamp"
    ),
    "psirts": (
        "platform_account_id string, serial_number string, psirt_id bigint, "
        "vulnerability_status string, vulnerability_reason string, product_family string, "
        "product_id string, software_version string, updated_at timestamp, partition_key string"
    ),
    "field_notices": (
        "platform_account_id string, serial_number string, field_notice_id bigint, "
        "vulnerability_status string, vulnerability_reason string, delete_flag boolean, "
        "updated_at timestamp"
    ),
    "finding": (
        "finding_id string, run_id string, platform_account_id string, customer_id string, "
        "assessment_id string, execution_id string, source string, source_id string, "
        "ic_type string, asset_key string, pid string, asset_type string, serial_number string, "
        "product_family string, hostname string, os_version string, os_type string, "
        "severity string, rule_name string, detected_at timestamp, technology string, "
        "finding_type string, finding_status string, finding_description string, "
        "reference_urls string, finding_reason string, evidence_log string, "
        "recommendation string, remediation string, functional_category string, "
        "assessment_category string, architecture string, cmd_collection_time timestamp"
    ),
    "traces": (
        "trace_id string, thread_id string, import_index int, date date, start_time timestamp, "
        "ingested_at timestamp, app string, input string, output string, "
        "routing_decision string, agent_name string, agent_skill string, "
        "context struct<source:string, url:string, language:string, app:string, "
        f"context_id:string, url_params:{FILTER_MAP}, page_filters:{FILTER_MAP}, "
        f"call_filters:{FILTER_MAP}, app_tags:array<string>>, "
        "history string, input_language string, output_language string, "
        "input_embedding array<float>"
    ),
    "spans": (
        "trace_id string, span_id string, parent_span_id string, name string, tool_name string, "
        "status string, arguments string, output string, start_time timestamp, "
        "end_time timestamp, tokens_in bigint, tokens_out bigint"
    ),
    "feedback": (
        "trace_id string, score double, comment string, verdict string, "
        "categories array<string>, defects array<string>, is_test boolean, "
        "expected_agent string, submitted_at timestamp, reviewed_at timestamp"
    ),
    "progress": (
        "event_id bigint, request_id string, context_id string, task_id string, status string, "
        "status_message string, created_at timestamp, received_at timestamp"
    ),
    "match_changes": (
        "change_id bigint, operation string, platform_account_id string, serial_number string, psirt_id bigint, "
        "severity_level_name string, vulnerability_status string, changed_at timestamp"
    ),
    "components": (
        "component_id string, parent_id string, platform_account_id string, kind string, "
        "last_date_of_support timestamp, list_price double"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "searches": "search_id bigint, query string, embedding array<float>",
    "passages": "passage_id bigint, source string, body string, embedding array<float>",
    "labels": "doc_id bigint, quality int, toxic int",
}
