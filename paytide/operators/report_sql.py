"""What the management reports and statements compute, as SQL over the payroll tables.

The tables are weekly_payroll, weekly_deduction_lines, monthly_payroll,
monthly_deductions, vacation_credits, closes, payroll_months, shift_calendar,
employees, validity, attendance (admitted marks), hour_rows (those with a
shift, in micro-hours), mark_status, unpaid_attendance, logins, payroll_weeks,
hires (all requests), shift_rows (those that count), removal_ops, and the
catalogues holidays, deduction_types and app_users.
"""

PAYROLL_COST_BY_POSITION_SQL = """
SELECT position_name, date_trunc('month', week_start)::DATE AS month_start, count(DISTINCT doc) AS employees,
       sum(gross) AS gross, sum(ccss) AS ccss, sum(total_deductions) AS total_deductions, sum(net) AS net
FROM weekly_payroll JOIN employees USING (doc) GROUP BY ALL"""

HOURS_BY_SHIFT_SQL = """
SELECT shift_name, date_trunc('month', week_start)::DATE AS month_start, count(*) AS marks, count(DISTINCT doc) AS employees,
       round(sum(ordinary_uh)::DECIMAL(20, 0) * 0.000001, 2) AS ordinary_hours,
       round(sum(overtime_uh)::DECIMAL(20, 0) * 0.000001, 2) AS overtime_hours,
       round(sum(holiday_uh)::DECIMAL(20, 0) * 0.000001, 2) AS holiday_hours,
       sum(overtime_uh)::DOUBLE / nullif(sum(ordinary_uh + overtime_uh + holiday_uh), 0)::DOUBLE AS overtime_share
FROM hour_rows GROUP BY ALL"""

HOLIDAY_PREMIUM_SQL = """
SELECT holiday_id, holiday_name, holiday_date, count(DISTINCT doc) AS employees,
       round(coalesce(sum(holiday_uh), 0)::DECIMAL(20, 0) * 0.000001, 2) AS holiday_hours,
       round(coalesce(sum(holiday_uh * (hourly_wage * 100)::BIGINT), 0)::DECIMAL(28, 0) * 0.00000002, 2) AS holiday_amount
FROM holidays LEFT JOIN hour_rows ON entry_date = holiday_date GROUP BY ALL"""

HEADCOUNT_BY_MONTH_SQL = """
SELECT month_start,
       (SELECT count(*) FROM employees WHERE hired_on BETWEEN month_start AND month_end) AS hires,
       (SELECT count(*) FROM employees WHERE removed_on BETWEEN month_start AND month_end) AS removals,
       (SELECT count(*) FROM employees WHERE hired_on <= month_end AND (removed_on IS NULL OR removed_on > month_end)) AS active_at_end,
       (SELECT count(DISTINCT doc) FROM attendance WHERE entry_date BETWEEN month_start AND month_end) AS with_attendance
FROM payroll_months"""

DEDUCTION_TOTALS_BY_TYPE_SQL = """
SELECT deduction_type_id, line_kind, date_trunc('month', week_start)::DATE AS month_start, sum(amount) AS amount,
       count(DISTINCT doc) AS employees, count(*) AS lines
FROM weekly_deduction_lines GROUP BY ALL"""

TOP_OVERTIME_EMPLOYEES_SQL = """
WITH s AS (SELECT date_trunc('month', week_start)::DATE AS month_start, doc, sum(overtime_uh) AS uh
           FROM hour_rows GROUP BY ALL HAVING sum(overtime_uh) > 0)
SELECT month_start, row_number() OVER (PARTITION BY month_start ORDER BY uh DESC, doc) AS rank, doc,
       round(uh::DECIMAL(20, 0) * 0.000001, 2) AS overtime_hours
FROM s QUALIFY rank <= 10"""

YEAR_TO_DATE_PAY_SQL = """
SELECT a.doc, a.week_start, a.gross, a.net, sum(b.gross) AS ytd_gross, sum(b.net) AS ytd_net
FROM weekly_payroll a JOIN weekly_payroll b
  ON a.doc = b.doc AND year(a.week_start) = year(b.week_start) AND b.week_start <= a.week_start
GROUP BY ALL"""

ATTENDANCE_ANOMALIES_SQL = """
WITH m AS (SELECT DISTINCT source_file, op_date, seq, doc, entry_time AS a, exit_time AS b FROM attendance),
overlapped AS (SELECT DISTINCT x.source_file, x.op_date, x.seq FROM m x JOIN m y
             ON x.doc = y.doc AND y.a < x.b AND y.b > x.a
             AND (x.source_file, x.op_date, x.seq) != (y.source_file, y.op_date, y.seq))
SELECT source_file, op_date, seq, doc, coalesce(b < a, false) AS negative_span,
       coalesce(b - a > INTERVAL 24 HOUR, false) AS over_24h, (source_file, op_date, seq) IN (FROM overlapped) AS overlapping
FROM m WHERE negative_span OR over_24h OR overlapping"""

LATE_MARKS_SQL = """
SELECT date_diff('day', entry_time::DATE, op_date) AS days_late, count(*) AS rows, count(*) FILTER (admitted) AS admitted,
       count(unpaid_reason) AS unpaid
FROM mark_status WHERE entry_time IS NOT NULL GROUP BY ALL"""

LOGIN_OUTCOMES_DAILY_SQL = """
SELECT attempted_at::DATE AS day, event_type_id, result_code, count(*) AS attempts, count(DISTINCT username) AS users,
       count(DISTINCT client_ip) AS addresses
FROM logins GROUP BY ALL"""

WEEKLY_CLOSE_SUMMARY_SQL = """
SELECT close_date, week_start, count(doc) AS employees, coalesce(sum(gross), 0) AS gross, coalesce(sum(ccss), 0) AS ccss,
       coalesce(sum(total_deductions), 0) AS total_deductions, coalesce(sum(net), 0) AS net,
       (SELECT count(*) FROM unpaid_attendance u WHERE u.week_start = closes.week_start) AS unpaid_marks
FROM closes LEFT JOIN weekly_payroll USING (close_date, week_start) GROUP BY ALL"""

MONTH_CLOSE_SUMMARY_SQL = """
SELECT close_date, count(doc) AS pairs, count(DISTINCT month_start) AS months, coalesce(sum(gross), 0) AS gross,
       coalesce(sum(net), 0) AS net,
       (SELECT count(*) FROM monthly_deductions d WHERE d.rolled_on = closes.close_date) AS deduction_rows,
       (SELECT count(*) FROM vacation_credits v WHERE v.close_date = closes.close_date) AS vacation_credited
FROM closes LEFT JOIN monthly_payroll ON rolled_on = close_date WHERE is_month_close GROUP BY ALL"""

SHIFT_MIX_BY_WEEK_SQL = """
SELECT week_start, shift_name, count(*) AS employees FROM shift_calendar GROUP BY ALL
UNION ALL
SELECT week_start, NULL, count(DISTINCT doc) FROM attendance
WHERE (doc, week_start) NOT IN (SELECT (doc, week_start) FROM shift_calendar) GROUP BY ALL"""

DEDUCTION_ENROLLMENT_SQL = """
SELECT month_start, t.deduction_type_id,
       count(*) FILTER (assoc_date <= month_end AND (dissoc_date IS NULL OR dissoc_date > month_end)) AS active_at_end,
       count(*) FILTER (assoc_date BETWEEN month_start AND month_end) AS attached,
       count(*) FILTER (dissoc_date BETWEEN month_start AND month_end) AS detached
FROM payroll_months CROSS JOIN deduction_types t LEFT JOIN validity v ON v.deduction_type_id = t.deduction_type_id GROUP BY ALL"""

REPEATED_MARKS_SQL = """
WITH g AS (SELECT doc, entry_time, exit_time, week_start, count(*) AS copies, count(DISTINCT (source_file, op_date, seq)) AS addresses
           FROM attendance GROUP BY ALL HAVING count(*) > 1),
worked AS (SELECT DISTINCT doc, entry_time, exit_time, uh FROM hour_rows)
SELECT g.doc, g.entry_time::TIMESTAMP AS entry_time, g.exit_time::TIMESTAMP AS exit_time, copies, addresses,
       round((coalesce(uh, 0) * (copies - 1))::DECIMAL(20, 0) * 0.000001, 2) AS extra_hours
FROM g LEFT JOIN worked w ON g.doc = w.doc AND g.entry_time = w.entry_time AND g.exit_time IS NOT DISTINCT FROM w.exit_time"""

WEEKLY_REPORT_SQL = """
SELECT doc, week_start, week_start + 6 AS week_end,
       strftime(week_start, '%d/%m/%Y') || ' - ' || strftime(week_start + 6, '%d/%m/%Y') AS week_label,
       gross, total_deductions, net, ordinary_hours, overtime_hours, holiday_hours,
       row_number() OVER (PARTITION BY doc ORDER BY week_start) AS ordinal, count(*) OVER (PARTITION BY doc) AS weeks_shown
FROM weekly_payroll"""

ATTENDANCE_DETAIL_SQL = """
SELECT doc, source_file, op_date, seq, week_start, entry_date AS work_date, strftime(entry_time, '%H:%M') AS entry_hhmm,
       strftime(exit_time, '%H:%M') AS exit_hhmm, shift_name,
       round(ordinary_uh::DECIMAL(20, 0) * 0.000001, 2) AS ordinary_hours,
       round(overtime_uh::DECIMAL(20, 0) * 0.000001, 2) AS overtime_hours,
       round(holiday_uh::DECIMAL(20, 0) * 0.000001, 2) AS holiday_hours,
       round((ordinary_uh * (hourly_wage * 100)::BIGINT)::DECIMAL(28, 0) * 0.00000001, 2) AS ordinary_amount,
       round((overtime_uh * (hourly_wage * 100)::BIGINT)::DECIMAL(28, 0) * 0.000000015, 2) AS overtime_amount,
       round((holiday_uh * (hourly_wage * 100)::BIGINT)::DECIMAL(28, 0) * 0.00000002, 2) AS holiday_amount
FROM hour_rows"""

EMPLOYEE_LIST_SQL = "SELECT doc, full_name, position_name, hourly_wage FROM employees WHERE removed_on IS NULL"

WEEKLY_DEDUCTION_REPORT_SQL = """
SELECT l.doc, week_start, line_kind, l.deduction_type_id, deduction_name, amount,
       (CASE WHEN l.deduction_type_id = 1 THEN 10.67 WHEN value <= 1 THEN value * 100 ELSE 0 END)::DECIMAL(10, 2) AS percentage, amount = 0 AS hidden
FROM weekly_deduction_lines l LEFT JOIN deduction_types USING (deduction_type_id) LEFT JOIN validity v USING (doc, deduction_type_id)"""

MONTHLY_REPORT_SQL = """
SELECT doc, month_start, upper(strftime(month_start, '%B %Y')) AS month_label, gross, total_deductions, net,
       row_number() OVER (PARTITION BY doc ORDER BY month_start) AS ordinal, count(*) OVER (PARTITION BY doc) AS months_shown
FROM monthly_payroll"""

MONTHLY_DEDUCTION_REPORT_SQL = """
SELECT d.doc, month_start, upper(strftime(month_start, '%B %Y')) AS month_label, deduction_type_id, deduction_name, amount,
       coalesce(value * 100, 0)::DECIMAL(18, 2) AS percentage
FROM monthly_deductions d LEFT JOIN deduction_types USING (deduction_type_id) LEFT JOIN validity v USING (doc, deduction_type_id)"""

ABSENT_WEEKS_SQL = """
WITH absent AS (SELECT * FROM shift_calendar s WHERE NOT EXISTS (FROM attendance a WHERE a.doc = s.doc AND a.week_start = s.week_start))
SELECT s.doc, s.week_start, s.shift_name,
       (SELECT count(*) FROM mark_status m WHERE NOT admitted AND translate(m.doc, ' -', '') = translate(s.doc, ' -', '')
        AND m.entry_time::DATE BETWEEN s.week_start AND s.week_start + 6) AS lost_marks,
       CASE WHEN removed_on <= s.week_start + 6 THEN removed_on END AS removed_on
FROM absent s JOIN employees USING (doc)"""

DEDUCTION_REFUNDS_SQL = """
WITH charged AS (SELECT doc, week_start, close_date, deduction_type_id, sum(amount) AS charged FROM weekly_deduction_lines GROUP BY ALL),
declared AS (
    SELECT c.*, deduction_name, is_percentage, gross, CASE WHEN t.is_mandatory THEN rate WHEN assoc_date <= c.close_date
           AND (dissoc_date IS NULL OR dissoc_date > c.close_date) THEN value END AS value
    FROM charged c JOIN weekly_payroll USING (doc, week_start) LEFT JOIN deduction_types t USING (deduction_type_id)
    LEFT JOIN validity USING (doc, deduction_type_id)),
due AS (SELECT *, round(coalesce(CASE WHEN is_percentage THEN gross * value ELSE value END, 0), 2)::DECIMAL(18, 2) AS due FROM declared)
SELECT doc, week_start, deduction_type_id, deduction_name, charged::DECIMAL(18, 2) AS charged, due, (charged - due)::DECIMAL(18, 2) AS refund
FROM due WHERE charged != due"""

ATTENDANCE_HOURS_SQL = """
WITH m AS (SELECT a.*, shift_name, hour_limit * 1000000 AS top, date_diff('minute', entry_time, exit_time) AS minutes,
                  entry_date IN (SELECT holiday_date FROM holidays) AS is_holiday
           FROM attendance a JOIN shift_calendar USING (doc, week_start)),
worked AS (SELECT *, minutes * 1000000 // 60 AS uh FROM m)
SELECT source_file, op_date, seq, doc, week_start, shift_name, minutes, (uh::DECIMAL(20, 0) * 0.000001)::DECIMAL(12, 6) AS hours, is_holiday,
       (CASE WHEN is_holiday THEN 0 ELSE least(coalesce(uh, 0), top) END::DECIMAL(20, 0) * 0.000001)::DECIMAL(12, 6) AS ordinary_hours,
       (CASE WHEN is_holiday THEN 0 ELSE greatest(coalesce(uh, 0) - top, 0) END::DECIMAL(20, 0) * 0.000001)::DECIMAL(12, 6) AS overtime_hours,
       (CASE WHEN is_holiday THEN coalesce(uh, 0) ELSE 0 END::DECIMAL(20, 0) * 0.000001)::DECIMAL(12, 6) AS holiday_hours
FROM worked"""

UNPAID_ATTENDANCE_SQL = """
SELECT a.source_file, a.op_date, a.seq, a.doc, a.week_start,
       CASE WHEN close_date IS NULL THEN 'week_never_closed' WHEN a.op_date > close_date THEN 'loaded_after_close' ELSE 'no_shift' END AS reason
FROM attendance a LEFT JOIN closes c ON a.week_start = c.week_start
WHERE close_date IS NULL OR a.op_date > close_date
   OR (a.doc, a.week_start) NOT IN (SELECT (doc, assigned_week) FROM shift_rows s JOIN closes k ON assigned_week = k.week_start WHERE s.op_date <= k.close_date)"""

WEEKLY_VOLUNTARY_SQL = """
SELECT doc, week_start, round(sum(CASE WHEN value > 1 THEN value ELSE gross * value END), 2) AS voluntary, count(*) AS associations
FROM weekly_payroll JOIN validity USING (doc)
WHERE assoc_date <= close_date AND (dissoc_date IS NULL OR dissoc_date > close_date) GROUP BY ALL"""

MONTHLY_DEDUCTIONS_SQL = """
WITH l AS (SELECT doc, date_trunc('month', week_start)::DATE AS month_start, deduction_type_id, close_date, amount FROM weekly_deduction_lines),
started AS (SELECT doc, month_start, deduction_type_id, min(close_date) AS first_close FROM l GROUP BY ALL),
rolled AS (SELECT doc, month_start, deduction_type_id, min(close_date) AS rolled_on
           FROM started JOIN closes ON is_month_close AND close_date >= first_close GROUP BY ALL)
SELECT doc, month_start, deduction_type_id, rolled_on, sum(amount) AS amount
FROM l JOIN rolled USING (doc, month_start, deduction_type_id) WHERE close_date <= rolled_on GROUP BY ALL"""

MONTHLY_PAYROLL_COMPLETE_SQL = """
SELECT doc, date_trunc('month', week_start)::DATE AS month_start, sum(gross) AS gross, sum(total_deductions) AS total_deductions,
       sum(net) AS net, count(*) AS weeks
FROM weekly_payroll GROUP BY ALL"""

PERIOD_STATUS_SQL = """
SELECT 'week' AS period_kind, week_start AS period_start, week_start < (SELECT max(week_start) FROM payroll_weeks) AS is_closed,
       week_start IN (SELECT week_start FROM closes) AS paid
FROM payroll_weeks
UNION ALL
SELECT 'month', month_start, month_start < (SELECT max(month_start) FROM payroll_months) OR month_start IN (SELECT month_start FROM monthly_payroll),
       month_start IN (SELECT month_start FROM monthly_payroll)
FROM payroll_months"""

MANDATORY_DEDUCTIONS_SQL = """
SELECT doc, deduction_type_id, deduction_name, hired_on AS assoc_date, (rate * 100)::DECIMAL(10, 2) AS value
FROM employees CROSS JOIN deduction_types WHERE is_mandatory"""

USER_DIRECTORY_SQL = """
SELECT username, password_token, user_type, 'catalogue' AS source, NULL AS doc, NULL AS created_on FROM app_users
UNION ALL
SELECT username, password_token, effective_user_type, 'hire', doc, op_date FROM hires WHERE admitted"""

AUDIT_LOG_SQL = """
SELECT 5 AS event_type_id, op_date, source_file, seq, doc, NULL::DECIMAL(12, 2) AS hours FROM hires WHERE admitted
UNION ALL
SELECT 10, op_date, source_file, seq, r.doc, NULL FROM removal_ops r JOIN employees e ON r.doc = e.doc AND hired_on <= op_date
UNION ALL
SELECT 7, op_date, source_file, seq, doc, NULL FROM shift_rows
UNION ALL
SELECT 8, op_date, source_file, seq, doc, round(date_diff('minute', entry_time, exit_time) / 60, 2)::DECIMAL(12, 2) FROM attendance"""
