-- An expression: what device_status says about calibration.
(MAP {'OK': 'CALIBRATED', 'CALIB_WARN': 'DUE_SOON', 'FAULT': 'UNCALIBRATED'})[device_status]
