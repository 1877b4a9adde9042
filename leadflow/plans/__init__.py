"""The funnel reports, grouped by the audience that reads them."""
