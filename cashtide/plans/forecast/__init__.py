"""Cash forecasts from open invoices and planned revenue, and their variants."""
