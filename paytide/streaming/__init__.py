"""Structured Streaming jobs: live hours, sign-in audit, failed sign-ins, incremental payroll."""
