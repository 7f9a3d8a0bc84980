"""The combined KPI scorecard and the pages that display it."""
