"""DataFrame operators, grouped by concern.

* ``prepare``          -- parse, filter and number raw rating lines; clean the catalog.
* ``quality``          -- reports on rejected, repeated, late and uncatalogued lines.
* ``stats``            -- per-book statistics and leaderboards, exact and approximate.
* ``search``           -- title search, co-liking ("also liked") and whole-log searches.
* ``split``            -- hash and random train/test splits.
* ``model``            -- ALS fitting, scoring, recommending, persistence.
* ``metrics``          -- error, ranking and coverage metrics.
* ``recommendations``  -- shaping stored lists: titles, rater counts, bands, ranks, lookups.
* ``ordering``         -- skew-safe numbering, running maxima and top-k helpers.
"""
