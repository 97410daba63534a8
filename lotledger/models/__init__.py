"""Models trained on the listings: valuation, classification, segmentation and recommendations."""
