"""Motion-sensor analytics and activity recognition on Spark DataFrames.

Raw smartphone sensor logs (accelerometer, gyroscope, GPS) are split into
continuous segments, cleaned, smoothed, scaled, summarised per window or cut
into fixed-length sequences, and fed to activity classifiers.  Every step is a
DataFrame function that runs on a cluster; see ``motionframe.plans`` for the
jobs built from them.
"""

__version__ = "0.1.0"
