"""Tables for the dashboard's overview, analysis and risk pages."""
