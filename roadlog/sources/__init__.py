"""The raw layer: landed feed lines, snapshots, paged API pulls and dated layers."""
