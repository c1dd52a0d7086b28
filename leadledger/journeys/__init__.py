"""Customer journey analytics: sessions, traffic sources, funnels, cohorts and conversion paths."""
