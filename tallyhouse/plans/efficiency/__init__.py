"""Team efficiency: batting rates and home runs per payroll million."""
