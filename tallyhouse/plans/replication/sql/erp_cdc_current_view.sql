-- uses: winning_changes
SELECT vbeln, posnr, vbtyp, kunnr, matnr, erdat, menge, netpr, waerk FROM winning_changes
