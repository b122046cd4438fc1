"""Building blocks: star schema, energy and PR metrics, fault rules, runs, tariffs, charts."""
