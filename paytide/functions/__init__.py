"""Column expressions shared by the payroll operators (all JVM-side, no UDFs)."""
