"""Silver-layer models: fraud scoring, evaluation, explanation, anomaly detection, segmentation."""
