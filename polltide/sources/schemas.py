"""The declared schema of every input table."""

SCHEMAS = {
    # Manually entered workbook: one row per poll, question, matchup and option. Numbers are unparsed strings.
    "poll_sheet": """
        sheet string, poll_id string, house string, n_resp string, margin_error string, survey_mode string,
        pub_date date, start_date date, end_date date, question string, matchup string,
        candidate_published string, candidate string, party string, pct_party string, pct_candidate string,
        source_url string, notes string, entered_at timestamp""",
    # CSV exports with new and corrected polls, one row per file.
    "sheet_uploads": "upload_id bigint, sheet string, file_name string, uploaded_at timestamp, body string",
    # One row per race on a sheet, with its settings.
    "races": """
        race_id bigint, sheet string, kind string, question string, cutoff date, cutoff_inclusive boolean,
        key_with_id boolean, zero_fill boolean, contenders array<string>, election_date date""",
    # Analyst-defined deny, renaming, grouping and chart rules, in rule_id order.
    "race_rules": "rule_id bigint, race_id bigint, rule_kind string, match_text string, new_text string",
    # Report layout settings per race. The table is optional, and a race may have no row.
    "report_settings": "race_id bigint, show_marker boolean, hidden_options array<string>",
    # Approval ratings, one column per leader.
    "approval_sheet": """
        sheet string, survey_date date, approval double, approval_governor double, approval_mayor double""",
    # Capture database tables: one form per poll, its survey design, its result entries, and each entry's votes.
    "survey_forms": """
        form_id bigint, race_id bigint, house string, start_date date, end_date date, created_at timestamp""",
    "survey_designs": """
        form_id bigint, n_resp int, margin_error double, survey_mode string, created_at timestamp""",
    "result_entries": "entry_id bigint, form_id bigint, created_at timestamp",
    "result_votes": "entry_id bigint, party string, pct double, created_at timestamp",
    "party_colours": "party_name string, colour string",
    # External sampler dumps: one row per run with its column labels, and one row per draw.
    "sampler_runs": """
        run_id bigint, race_id bigint, run_date date, first_start date, horizon date,
        option_labels array<string>, colours array<string>, node_labels array<string>""",
    "sampler_chains": "run_id bigint, sim int, thetas array<double>",
}
