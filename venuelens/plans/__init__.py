"""Composed plans over listings: cleaning profiles, business queries,
study reports, dashboard views, BI measures and end-to-end studies."""
