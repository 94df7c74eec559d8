"""Analytical operators: DataFrame in, DataFrame out.

Modules by theme:

* ``actions``      - usable and buy rows of the behaviour log.
* ``traffic``      - page views, visitors, paying rate, click-through, bounce, KPIs.
* ``funnel``       - behaviour totals and stage funnels.
* ``repurchase``   - purchase counts per buyer and item, repurchase rates, purchase gaps.
* ``recency``      - buyer recency/frequency features and median segments.
* ``sales``        - clean sales lines, customer features, catalogue checks.
* ``quantiles``    - exact nearest-rank and interpolated quantiles, distributed.
* ``rfm``          - quintile scores, composite, octile levels and tiers.
* ``clustering``   - scaling, nearest-centre assignment, k-means, cluster quality.
* ``distance_sums`` - distances of every point to every cluster, summed by region.
* ``silhouette``   - exact, sampled and squared-distance silhouette scores.
* ``distributions``- value counts, histograms, kernel densities.
* ``quality``      - null profiles and validity reports.
* ``dedup``        - removal of re-delivered rows.
* ``merge``        - keyed upsert of result tables.
"""
