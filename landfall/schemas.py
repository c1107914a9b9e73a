"""Column lists of the delivered feeds, the landed raw tables and the models.

Names are the normalized warehouse names of the delivered headers, in delivery order.
"""

from __future__ import annotations

# Landing metadata appended to every raw table row.
LANDING_COLUMNS = ("last_updated_datetime", "batch_id", "source_file", "source_line")

# Readership comma CSV, 18 columns.
READERSHIP_CSV_COLUMNS = (
    "contributor_provided_id", "wire_number", "class_number", "customer_number", "customer_name",
    "firm_number", "uuid", "user_name", "business_email", "customer_country", "customer_state",
    "customer_city", "transaction_id", "primary_supplied_tickers", "authors", "title", "post_date",
    "transaction_date",
)

# Account-statistics CSV, 12 columns.
SEGMENT_CSV_COLUMNS = (
    "id", "event_date", "account_name", "user_name", "email", "doc_id", "document_posted_date",
    "headline", "analyst", "pb_id", "account_type", "account_status",
)

# Headerless pipe-delimited document views, 10 fields after title repair.
ZIP_VIEW_COLUMNS = (
    "raw_doc_id", "id1", "id2", "divisionname", "name", "useremail", "id3", "viewed_datetime",
    "title", "category",
)

# Banner workbook, 39 columns after header promotion and positional renames.
BANNER_COLUMNS = (
    "doc_id_contributor", "e_mail", "datetime_read", "platform", "reader_id_factset", "reader_name",
    "phone", "parent_firm_id_factset", "parent_firm_name", "firm_id_factset", "firm_name",
    "firm_address", "firm_city", "firm_state", "firm_country", "doc_id_factset",
    "readership_event_id_factset", "datetime_published", "datetime_received", "report_title",
    "primary_issuer_ticker", "primary_issuer_name", "primary_analyst_code_contributor",
    "primary_analyst_code_factset", "primary_analyst_name", "number_of_pages_in_report",
    "report_purpose", "report_focus", "asset_class", "asset_type", "primary_industry_code_factset",
    "primary_industry_name_factset", "security_type", "discipline", "research_approach",
    "periodicity", "region", "country", "compilation_indicator",
)
# Zero-based banner header positions renamed because their delivered names repeat.
BANNER_POSITION_NAMES = {10: "firm_address", 11: "firm_city", 12: "firm_state", 13: "firm_country"}

# Spacer workbook, 31 columns after dropping the empty spacer columns.
SPACER_COLUMNS = (
    "refinitiv_doc_id", "local_doc_id", "headline", "number_of_pages", "ticker", "industry",
    "country", "analyst", "refinitiv_analyst_id", "local_analyst_id", "published_date",
    "viewed_date", "client_name", "client_company_id", "user_name", "unique_id", "user_job_role",
    "user_division", "user_email", "user_phone", "user_address", "user_city", "user_state",
    "user_country", "client_address", "client_city", "client_state", "client_country",
    "client_type", "delivery", "transaction_id",
)
# Zero-based spacer positions that are always empty.
SPACER_DROPPED_POSITIONS = (1, 4, 5, 7, 11)
# Header labels of the spacer workbook, in priority order.
SPACER_HEADER_LABELS = ("Refinitiv Doc ID", "LSEG Doc ID")

# Collection-action extract, 19 columns.
ACTION_COLUMNS = (
    "extraction_date", "technical_company_code", "unique_action_code", "collector_in_charge",
    "action_code", "action_label", "origin", "creation_date", "expected_date", "effective_date",
    "view_date", "action_type", "media_type", "details", "auto", "state", "action_by",
    "cancellation_reason", "action_amount",
)
ACTION_KEY = "unique_action_code"
# The 17 columns whose digest tracks changes of an action (all but key and extraction date).
ACTION_TRACKED = tuple(c for c in ACTION_COLUMNS if c not in ("extraction_date", ACTION_KEY))

# Open-item extract, 89 columns; the two trailing underscores are delivered names.
TRANSACTION_COLUMNS = (
    "extraction_date", "record_type", "technical_buyer_code", "functional_buyer_code",
    "technical_payment_center_code", "functional_payment_center_code", "payment_center_entity_code",
    "payment_center_entity_name", "item_technical_number", "item_functional_number", "item_date",
    "due_date", "item_currency", "debit_or_credit",
    "initial_amount_including_taxes_in_transaction_currency",
    "initial_amount_including_taxes_in_accounting_currency_usd",
    "remaining_amount_in_transaction_currency_", "remaining_amount_in_accounting_currency_",
    "latest_balance_change_technical_date", "latest_balance_change_payment_receipt_date",
    "balance_to_zero_technical_date", "balance_to_zero_payment_receipt_date", "item_reference",
    "method_of_payment_code", "method_of_payment_label", "order_number", "order_date",
    "statement_number", "rejected_payment_date", "item_assignment_code_1", "item_assignment_code_2",
    "item_assignment_code_3", "item_assignment_code_4", "item_assignment_code_5",
    "item_assignment_code_6", "item_assignment_code_7", "item_assignment_code_8",
    "item_assignment_code_9", "item_assignment_code_10",
    "initial_amount_without_taxes_in_transaction_currency",
    "initial_amount_without_taxes_in_accounting_currency",
    "remaining_amount_without_taxes_in_transaction_currency",
    "remaining_amount_without_taxes_in_accounting_currency", "item_local_currency_code",
    "initial_amount_in_local_currency", "remaining_amount_in_local_currency",
    "initial_amount_without_taxes_in_local_currency",
    "remaining_amount_without_taxes_in_local_currency", "can_be_leader_invoice",
    "is_leading_invoice", "status_code", "status_internal_name", "sub_status_code",
    "sub_status_internal_name", "status_date", "status_resolver", "promise_of_payment_date",
    "status_details", "status_updated_by", "comment_date", "comment_author", "comment",
    "next_action_code", "next_action_date", "collector_in_charge", "primary_cpa_contact_name",
    "primary_cpa_contact_email", "primary_cpa_contact_phone", "items_late_delays",
    "payment_center_name", "buyer_name", "cpa_assignment_code_1", "cpa_assignment_code_2",
    "cpa_assignment_code_3", "cpa_assignment_code_4", "cpa_assignment_code_5",
    "cpa_assignment_code_6", "cpa_assignment_code_7", "cpa_assignment_code_8",
    "cpa_assignment_code_9", "cpa_assignment_code_10", "item_clearing_date",
    "cpa_collection_sidegroup_code", "cpa_collection_sidegroup_name",
    "last_completed_workflow_action_code", "last_completed_workflow_action_name",
    "last_completed_workflow_action_completed_date", "workflow_code", "workflow_name",
)
TRANSACTION_KEY = "item_technical_number"
# The 87 columns whose digest tracks changes of an open item.
TRANSACTION_TRACKED = tuple(c for c in TRANSACTION_COLUMNS if c not in ("extraction_date", TRANSACTION_KEY))

# KPI extract: the key pair, then the delivered payload.
KPI_COLUMNS = (
    "extraction_date", "technical_company_number", "dso_days", "overdue_amount_usd",
    "overdue_ratio", "open_items_count", "disputed_amount_usd", "currency",
)
KPI_KEY = "technical_company_number"

# Flat daily ad-spend table, 22 columns.
AD_SPEND_COLUMNS = (
    "snapshot_date", "campaign_id", "campaign_name", "campaign_created_date", "campaign_start_date",
    "campaign_end_date", "campaign_status", "campaign_updated_date", "campaign_channel",
    "campaign_currency", "ad_id", "ad_name", "ad_destination_url", "ad_created_date",
    "ad_updated_date", "ad_status", "campaign_type", "impressions", "clicks", "cost", "conversions",
    "last_updated_datetime",
)

# File ledger and date ledger columns.
FILE_LEDGER_COLUMNS = (
    "file_last_modified_timestamp", "current_time_utc", "env", "batch_id", "folder_name", "file_name",
)
DATE_LEDGER_COLUMNS = ("current_timestamp_utc", "env", "batch_id", "snapshot_date")

# History bookkeeping columns appended after the model columns.
HISTORY_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")
