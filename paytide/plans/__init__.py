"""Job plans: the Payroll facade, batch replay, catalogue load and exports."""
