-- Settlement lines, stated directly in SQL over the four inputs (DuckDB dialect).
-- Every order is fanned out to every tariff row of its key and the concept
-- flags are counted from that fan-out; the Spark job reaches the same flags
-- without the fan-out. Used to test the job, not by it.
WITH
tok AS (
    -- spreadsheet null tokens
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                   '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                   'nan', 'null']) AS t
),
clo_raw AS (
    SELECT
        CASE WHEN TIPO_DE_ORDEN IN (SELECT t FROM tok) THEN NULL ELSE TIPO_DE_ORDEN END AS TIPO_DE_ORDEN,
        CASE WHEN SUBTIPO_DE_ORDEN IN (SELECT t FROM tok) THEN NULL ELSE SUBTIPO_DE_ORDEN END AS SUBTIPO_DE_ORDEN,
        CASE WHEN PET_ATIS IN (SELECT t FROM tok) THEN NULL ELSE PET_ATIS END AS PET_ATIS,
        CASE WHEN CIUDAD IN (SELECT t FROM tok) THEN NULL ELSE CIUDAD END AS CIUDAD,
        CASE WHEN DEPARTAMENTO IN (SELECT t FROM tok) THEN NULL ELSE DEPARTAMENTO END AS DEPARTAMENTO,
        CASE WHEN XA_ACTUACION IN (SELECT t FROM tok) THEN NULL ELSE XA_ACTUACION END AS ACTUACION,
        CASE WHEN XA_ACCESS_TECHNOLOGY IN (SELECT t FROM tok) THEN NULL ELSE XA_ACCESS_TECHNOLOGY END AS MEDIO_DE_ACCESO,
        CASE WHEN EXTERNAL_ID IN (SELECT t FROM tok) THEN NULL ELSE EXTERNAL_ID END AS EXTERNAL_ID,
        FECHA_DE_CIERRE_FINAL,
        CASE WHEN NOMBRE_TECNICO IN (SELECT t FROM tok) THEN NULL ELSE NOMBRE_TECNICO END AS NOMBRE_TECNICO,
        coalesce(CASE WHEN A_SMART_TV_CABLEADO IN (SELECT t FROM tok) THEN NULL ELSE A_SMART_TV_CABLEADO END, 'No') AS A_SMART_TV_CABLEADO
    FROM cierres
),
clo AS (
    SELECT * REPLACE (regexp_replace(PET_ATIS,
            '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
            '', 'g') AS PET_ATIS)
    FROM clo_raw
),
mov AS (
    SELECT
        CASE WHEN PET_ATIS IN (SELECT t FROM tok) THEN NULL ELSE PET_ATIS END AS PET_ATIS,
        CASE WHEN TIPO_DE_ORDEN IN (SELECT t FROM tok) THEN NULL ELSE TIPO_DE_ORDEN END AS TIPO_DE_ORDEN,
        CASE WHEN SUBTIPO_DE_ORDEN IN (SELECT t FROM tok) THEN NULL ELSE SUBTIPO_DE_ORDEN END AS SUBTIPO_DE_ORDEN,
        CASE WHEN XA_ACCESS_TECHNOLOGY IN (SELECT t FROM tok) THEN NULL ELSE XA_ACCESS_TECHNOLOGY END AS XA_ACCESS_TECHNOLOGY,
        CASE WHEN TIPO_TRANSACCION IN (SELECT t FROM tok) THEN NULL ELSE TIPO_TRANSACCION END AS TIPO_TRANSACCION,
        CASE WHEN DESCRIPCION IN (SELECT t FROM tok) THEN NULL ELSE DESCRIPCION END AS DESCRIPCION,
        CASE WHEN DESC_TIPO_EQUIPO IN (SELECT t FROM tok) THEN NULL ELSE DESC_TIPO_EQUIPO END AS DESC_TIPO_EQUIPO,
        CASE WHEN isnan(CANTIDAD) THEN NULL ELSE CANTIDAD END AS CANTIDAD,
        CASE WHEN ACTUACION IN (SELECT t FROM tok) THEN NULL ELSE ACTUACION END AS ACTUACION,
        CODIGO,
        CASE WHEN SERIAL IN (SELECT t FROM tok) THEN NULL ELSE SERIAL END AS SERIAL,
        FECHA_DE_CIERRE_FINAL,
        CASE WHEN EXTERNAL_ID IN (SELECT t FROM tok) THEN NULL ELSE EXTERNAL_ID END AS EXTERNAL_ID,
        CASE WHEN FAMILIA IN (SELECT t FROM tok) THEN NULL ELSE FAMILIA END AS FAMILIA,
        CASE WHEN DEPARTAMENTO IN (SELECT t FROM tok) THEN NULL ELSE DEPARTAMENTO END AS DEPARTAMENTO,
        CASE WHEN TIPO IN (SELECT t FROM tok) THEN NULL ELSE TIPO END AS TIPO,
        CASE WHEN MODELO IN (SELECT t FROM tok) THEN NULL ELSE MODELO END AS MODELO,
        CASE WHEN TIPO_INGRESO_SAP IN (SELECT t FROM tok) THEN NULL ELSE TIPO_INGRESO_SAP END AS TIPO_INGRESO_SAP
    FROM consumo
),
bill AS (
    SELECT * FROM mov
    WHERE TIPO_DE_ORDEN IS DISTINCT FROM 'AVERIA'
      AND (TIPO_TRANSACCION = 'install'
           OR (TIPO_TRANSACCION = 'customer'
               AND SUBTIPO_DE_ORDEN IN ('TRASLADOBA', 'TRASLADOVOIBA', 'TRASLADOVOIBATV')))
),
hom AS (
    SELECT
        CASE WHEN DESCRIPCION IN (SELECT t FROM tok) THEN NULL ELSE DESCRIPCION END AS DESCRIPCION,
        CASE WHEN DESC_TIPO_EQUIPO IN (SELECT t FROM tok) THEN NULL ELSE DESC_TIPO_EQUIPO END AS DESC_TIPO_EQUIPO,
        CASE WHEN HOMOLOGADO IN (SELECT t FROM tok) THEN NULL ELSE HOMOLOGADO END AS HOMOLOGADO
    FROM homologado
),
cls AS (
    SELECT b.*, h.HOMOLOGADO
    FROM bill b JOIN hom h
      ON b.DESCRIPCION IS NOT DISTINCT FROM h.DESCRIPCION
     AND b.DESC_TIPO_EQUIPO IS NOT DISTINCT FROM h.DESC_TIPO_EQUIPO
    WHERE h.HOMOLOGADO IS NOT NULL AND h.HOMOLOGADO <> 'NA'
),
tot AS (
    SELECT PET_ATIS, TIPO_DE_ORDEN, SUBTIPO_DE_ORDEN, XA_ACCESS_TECHNOLOGY,
        sum(CASE WHEN HOMOLOGADO = 'ANTENA' THEN coalesce(CANTIDAD, 0) ELSE 0 END)::DOUBLE AS ANTENA,
        sum(CASE WHEN HOMOLOGADO = 'DECO_HD' THEN coalesce(CANTIDAD, 0) ELSE 0 END)::DOUBLE AS DECO_HD,
        sum(CASE WHEN HOMOLOGADO = 'DECO_IPTV' THEN coalesce(CANTIDAD, 0) ELSE 0 END)::DOUBLE AS DECO_IPTV,
        sum(CASE WHEN HOMOLOGADO = 'MODEM' THEN coalesce(CANTIDAD, 0) ELSE 0 END)::DOUBLE AS MODEM,
        sum(CASE WHEN HOMOLOGADO = 'BASEPORT' THEN coalesce(CANTIDAD, 0) ELSE 0 END)::DOUBLE AS BASEPORT,
        sum(CASE WHEN HOMOLOGADO = 'CABLE_UTP_W' THEN coalesce(CANTIDAD, 0) ELSE 0 END)::DOUBLE AS CABLE_UTP_W
    FROM cls
    WHERE PET_ATIS IS NOT NULL AND TIPO_DE_ORDEN IS NOT NULL
      AND SUBTIPO_DE_ORDEN IS NOT NULL AND XA_ACCESS_TECHNOLOGY IS NOT NULL
    GROUP BY PET_ATIS, TIPO_DE_ORDEN, SUBTIPO_DE_ORDEN, XA_ACCESS_TECHNOLOGY
),
bar AS (
    SELECT
        CASE WHEN MEDIO_DE_ACCESO IN (SELECT t FROM tok) THEN NULL ELSE MEDIO_DE_ACCESO END AS MEDIO_DE_ACCESO,
        CASE WHEN TIPOORDENFINAL IN (SELECT t FROM tok) THEN NULL ELSE TIPOORDENFINAL END AS TIPOORDENFINAL,
        CASE WHEN SUBTIPOORDENFINAL IN (SELECT t FROM tok) THEN NULL ELSE SUBTIPOORDENFINAL END AS SUBTIPOORDENFINAL,
        CASE WHEN CONCEPTO IN (SELECT t FROM tok) THEN NULL ELSE CONCEPTO END AS CONCEPTO,
        CASE WHEN isnan(PUNTOS) THEN NULL ELSE PUNTOS END AS PUNTOS,
        CASE WHEN isnan(VALOR_CLASE) THEN NULL ELSE VALOR_CLASE END AS VALOR_CLASE
    FROM baremo
),
joined AS (
    SELECT clo.PET_ATIS, clo.TIPO_DE_ORDEN, clo.SUBTIPO_DE_ORDEN, clo.MEDIO_DE_ACCESO, clo.CIUDAD,
           clo.DEPARTAMENTO, clo.ACTUACION, clo.EXTERNAL_ID, clo.FECHA_DE_CIERRE_FINAL,
           clo.NOMBRE_TECNICO, clo.A_SMART_TV_CABLEADO,
           tot.ANTENA, tot.DECO_HD, tot.DECO_IPTV, tot.MODEM, tot.BASEPORT, tot.CABLE_UTP_W,
           bar.CONCEPTO
    FROM clo
    JOIN tot ON clo.PET_ATIS = regexp_replace(tot.PET_ATIS,
            '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
            '', 'g')
    JOIN bar ON clo.TIPO_DE_ORDEN = bar.TIPOORDENFINAL
            AND clo.SUBTIPO_DE_ORDEN = bar.SUBTIPOORDENFINAL
            AND clo.MEDIO_DE_ACCESO = bar.MEDIO_DE_ACCESO
),
prepared AS (
    SELECT PET_ATIS, TIPO_DE_ORDEN, SUBTIPO_DE_ORDEN, MEDIO_DE_ACCESO, CIUDAD, DEPARTAMENTO,
           ACTUACION, EXTERNAL_ID, FECHA_DE_CIERRE_FINAL, NOMBRE_TECNICO, A_SMART_TV_CABLEADO,
           ANTENA, DECO_HD, DECO_IPTV, MODEM, BASEPORT, CABLE_UTP_W, CONCEPTO,
           count(*)::BIGINT AS FLAG
    FROM joined
    WHERE PET_ATIS IS NOT NULL AND TIPO_DE_ORDEN IS NOT NULL AND SUBTIPO_DE_ORDEN IS NOT NULL
      AND MEDIO_DE_ACCESO IS NOT NULL AND CIUDAD IS NOT NULL AND DEPARTAMENTO IS NOT NULL
      AND ACTUACION IS NOT NULL AND EXTERNAL_ID IS NOT NULL AND FECHA_DE_CIERRE_FINAL IS NOT NULL
      AND NOMBRE_TECNICO IS NOT NULL AND A_SMART_TV_CABLEADO IS NOT NULL AND CONCEPTO IS NOT NULL
    GROUP BY ALL
),
flags AS (
    SELECT PET_ATIS, TIPO_DE_ORDEN, SUBTIPO_DE_ORDEN, MEDIO_DE_ACCESO, CIUDAD, DEPARTAMENTO,
           ACTUACION, EXTERNAL_ID, FECHA_DE_CIERRE_FINAL, NOMBRE_TECNICO, A_SMART_TV_CABLEADO,
           ANTENA, DECO_HD, DECO_IPTV, MODEM, BASEPORT, CABLE_UTP_W,
           CASE WHEN MEDIO_DE_ACCESO = 'FIBRA' AND TIPO_DE_ORDEN = 'ALTA' THEN 'ALTAS_FIBRA'
                WHEN MEDIO_DE_ACCESO = 'FIBRA' AND TIPO_DE_ORDEN = 'POSVENTA' THEN 'POSVENTAS_FIBRA'
                WHEN MEDIO_DE_ACCESO = 'COBRE' AND TIPO_DE_ORDEN = 'ALTA' THEN 'ALTAS_COBRE'
                WHEN MEDIO_DE_ACCESO = 'COBRE' AND TIPO_DE_ORDEN = 'POSVENTA' THEN 'POSVENTAS_COBRE'
           END AS SEGMENT,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'CASA/EDIFICIO'), 0) AS f_casa,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'SMARTTV_CONECT'), 0) AS f_smarttv,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'BASEPORTADD WIRELESS'), 0) AS f_bp_wireless,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'BASEPORTADD CONNECT'), 0) AS f_bp_connect,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'CONNECT'), 0) AS f_connect,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'WIRELESS'), 0) AS f_wireless,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'DECOADD'), 0) AS f_decoadd,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'DECOIPTVADD_INAL'), 0) AS f_iptv_inal,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'DECOIPTVADD_CONECT'), 0) AS f_iptv_conect,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'CONFIG_MODEM'), 0) AS f_config_modem,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'FIRSTDECODTH_FO_VERTICAL'), 0) AS f_firstdeco,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'TRASLADO INTERNO'), 0) AS f_traslado,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'REPOSICION MODEM BA'), 0) AS f_repo_modem,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'REPONER CTROL REMOTO'), 0) AS f_ctrl_remoto,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'REUBICAR DECO IPTV CONNECT'), 0) AS f_reubicar,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'REPARACION INTERNA'), 0) AS f_reparacion,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'REPONER DECO IPTV WIRELESS'), 0) AS f_reponer_iptv,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'ACOMETIDA'), 0) AS f_acometida,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'CAJA'), 0) AS f_caja,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'NA'), 0) AS f_na,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'STRIP'), 0) AS f_strip,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'IP_D'), 0) AS f_ip_d,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'IP_T'), 0) AS f_ip_t,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'STRIP VERTICAL'), 0) AS f_strip_vertical,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'TRASLADO INTERNO BA'), 0) AS f_traslado_ba,
           coalesce(sum(FLAG) FILTER (WHERE CONCEPTO = 'TRASLADO INTERNO TV'), 0) AS f_traslado_tv
    FROM prepared
    GROUP BY ALL
),
altas_fibra AS (
    SELECT *,
        CASE WHEN f_casa = 1 THEN 1 ELSE 0 END::DOUBLE AS r_casa,
        -- the smart-TV value reads as null, so this rule never pays
        CASE WHEN f_smarttv = 1 AND NULL::VARCHAR = 'Si' AND CABLE_UTP_W > 0 THEN 1 ELSE 0 END::DOUBLE AS r_smarttv,
        CASE WHEN f_bp_wireless = 1 AND CABLE_UTP_W / greatest(DECO_IPTV, 1.0) <= 20.9 THEN BASEPORT ELSE 0 END::DOUBLE AS r_bp_wireless,
        CASE WHEN f_bp_connect = 1 AND CABLE_UTP_W / greatest(DECO_IPTV, 1.0) > 20.9 THEN BASEPORT ELSE 0 END::DOUBLE AS r_bp_connect,
        CASE WHEN f_connect = 1 AND CABLE_UTP_W > 0 THEN 1 ELSE 0 END::DOUBLE AS r_connect,
        CASE WHEN f_wireless = 1 AND CABLE_UTP_W = 0 AND MODEM = 0 AND (DECO_IPTV >= 1 OR DECO_HD >= 1) THEN 1 ELSE 0 END::DOUBLE AS r_wireless,
        CASE WHEN f_decoadd = 1 AND DECO_HD > 0 THEN DECO_HD - f_wireless ELSE 0 END::DOUBLE AS r_decoadd,
        CASE WHEN f_iptv_inal = 1 AND CABLE_UTP_W = 0 AND DECO_IPTV > 0 THEN DECO_IPTV - r_wireless ELSE 0 END::DOUBLE AS r_iptv_inal,
        CASE WHEN f_iptv_conect = 1 AND CABLE_UTP_W > 0 THEN DECO_HD + DECO_IPTV - r_connect - r_wireless - r_iptv_inal - r_decoadd ELSE 0 END::DOUBLE AS r_iptv_conect,
        CASE WHEN f_config_modem = 1 AND MODEM = 0 THEN 1 ELSE 0 END::DOUBLE AS r_config_modem
    FROM flags WHERE SEGMENT = 'ALTAS_FIBRA'
),
posventas_fibra AS (
    SELECT *,
        CASE WHEN f_casa = 1 THEN 1 ELSE 0 END::DOUBLE AS r_casa,
        CASE WHEN f_bp_wireless = 1 AND CABLE_UTP_W / greatest(DECO_IPTV, 1.0) <= 20.9 THEN BASEPORT ELSE 0 END::DOUBLE AS r_bp_wireless,
        CASE WHEN f_bp_connect = 1 AND CABLE_UTP_W / greatest(DECO_IPTV, 1.0) > 20.9 THEN BASEPORT ELSE 0 END::DOUBLE AS r_bp_connect,
        CASE WHEN f_iptv_inal = 1 AND CABLE_UTP_W = 0 THEN DECO_IPTV ELSE 0 END::DOUBLE AS r_iptv_inal,
        CASE WHEN f_iptv_conect = 1 AND CABLE_UTP_W > 0 THEN DECO_IPTV - r_iptv_inal ELSE 0 END::DOUBLE AS r_iptv_conect,
        CASE WHEN f_firstdeco = 1 AND ANTENA = 0 AND DECO_HD >= 1 AND f_casa = 0 THEN 1 ELSE 0 END::DOUBLE AS r_firstdeco,
        CASE WHEN f_traslado = 1 AND MODEM = 0 THEN 1 ELSE 0 END::DOUBLE AS r_traslado,
        CASE WHEN f_repo_modem = 1 AND MODEM = 1 THEN 1 ELSE 0 END::DOUBLE AS r_repo_modem,
        CASE WHEN f_ctrl_remoto = 1 AND 0 + ANTENA + 0 + DECO_HD + DECO_IPTV + MODEM + BASEPORT + CABLE_UTP_W = 0 THEN 1 ELSE 0 END::DOUBLE AS r_ctrl_remoto,
        CASE WHEN f_reubicar = 1 AND BASEPORT + MODEM + DECO_IPTV = 0 AND CABLE_UTP_W > 0 THEN 1 ELSE 0 END::DOUBLE AS r_reubicar,
        CASE WHEN f_reparacion = 1 THEN 1 ELSE 0 END::DOUBLE AS r_reparacion,
        CASE WHEN f_reponer_iptv = 1 AND DECO_IPTV > 0 THEN 1 ELSE 0 END::DOUBLE AS r_reponer_iptv
    FROM flags WHERE SEGMENT = 'POSVENTAS_FIBRA'
),
altas_cobre AS (
    SELECT *,
        CASE WHEN f_acometida = 1 AND 0 >= 150 THEN 1 ELSE 0 END::DOUBLE AS r_acometida,
        CASE WHEN f_caja = 1 AND 0 > 0 THEN 1 ELSE 0 END::DOUBLE AS r_caja,
        CASE WHEN f_decoadd = 1 THEN DECO_HD - 1 ELSE 0 END::DOUBLE AS r_decoadd,
        CASE WHEN f_na = 1 THEN DECO_HD - r_decoadd ELSE 0 END::DOUBLE AS r_na,
        CASE WHEN f_strip = 1 AND 0 = 0 THEN 1 ELSE 0 END::DOUBLE AS r_strip
    FROM flags WHERE SEGMENT = 'ALTAS_COBRE'
),
posventas_cobre AS (
    SELECT *,
        CASE WHEN f_caja = 1 AND 0 > 0 THEN 1 ELSE 0 END::DOUBLE AS r_caja,
        CASE WHEN f_decoadd = 1 THEN DECO_HD - 1 ELSE 0 END::DOUBLE AS r_decoadd,
        CASE WHEN f_strip = 1 AND 0 = 0 THEN 1 ELSE 0 END::DOUBLE AS r_strip,
        CASE WHEN f_ip_d = 1 THEN 2 ELSE 0 END::DOUBLE AS r_ip_d,
        CASE WHEN f_ip_t = 1 THEN 2 ELSE 0 END::DOUBLE AS r_ip_t,
        CASE WHEN f_strip_vertical = 1 AND ANTENA = 0 THEN 1 ELSE 0 END::DOUBLE AS r_strip_vertical,
        CASE WHEN f_traslado_ba = 1 AND MODEM = 0 THEN 1 ELSE 0 END::DOUBLE AS r_traslado_ba,
        CASE WHEN f_traslado_tv = 1 AND DECO_HD > 0 THEN 1 ELSE 0 END::DOUBLE AS r_traslado_tv,
        CASE WHEN f_repo_modem = 1 AND MODEM = 1 THEN 1 ELSE 0 END::DOUBLE AS r_repo_modem,
        CASE WHEN f_ctrl_remoto = 1 AND 0 + DECO_HD + MODEM + CABLE_UTP_W = 0 THEN 1 ELSE 0 END::DOUBLE AS r_ctrl_remoto
    FROM flags WHERE SEGMENT = 'POSVENTAS_COBRE'
),
results AS (
    SELECT * FROM (
        SELECT PET_ATIS, TIPO_DE_ORDEN, SUBTIPO_DE_ORDEN, MEDIO_DE_ACCESO, CIUDAD, DEPARTAMENTO,
               ACTUACION, EXTERNAL_ID, FECHA_DE_CIERRE_FINAL, NOMBRE_TECNICO, A_SMART_TV_CABLEADO,
               ANTENA, DECO_HD, DECO_IPTV, MODEM, BASEPORT, CABLE_UTP_W, SEGMENT,
               r_casa AS "CASA/EDIFICIO", r_smarttv AS "SMARTTV_CONECT",
               r_bp_wireless AS "BASEPORTADD WIRELESS", r_bp_connect AS "BASEPORTADD CONNECT",
               r_connect AS "CONNECT", r_wireless AS "WIRELESS", r_decoadd AS "DECOADD",
               r_iptv_inal AS "DECOIPTVADD_INAL", r_iptv_conect AS "DECOIPTVADD_CONECT",
               r_config_modem AS "CONFIG_MODEM"
        FROM altas_fibra
    ) UNPIVOT (RESULTADO FOR ATRIBUTO IN ("CASA/EDIFICIO", "SMARTTV_CONECT", "BASEPORTADD WIRELESS",
        "BASEPORTADD CONNECT", "CONNECT", "WIRELESS", "DECOADD", "DECOIPTVADD_INAL",
        "DECOIPTVADD_CONECT", "CONFIG_MODEM"))
    UNION ALL
    SELECT * FROM (
        SELECT PET_ATIS, TIPO_DE_ORDEN, SUBTIPO_DE_ORDEN, MEDIO_DE_ACCESO, CIUDAD, DEPARTAMENTO,
               ACTUACION, EXTERNAL_ID, FECHA_DE_CIERRE_FINAL, NOMBRE_TECNICO, A_SMART_TV_CABLEADO,
               ANTENA, DECO_HD, DECO_IPTV, MODEM, BASEPORT, CABLE_UTP_W, SEGMENT,
               r_casa AS "CASA/EDIFICIO", r_bp_wireless AS "BASEPORTADD WIRELESS",
               r_bp_connect AS "BASEPORTADD CONNECT", r_iptv_inal AS "DECOIPTVADD_INAL",
               r_iptv_conect AS "DECOIPTVADD_CONECT", r_firstdeco AS "FIRSTDECODTH_FO_VERTICAL",
               r_traslado AS "TRASLADO INTERNO", r_repo_modem AS "REPOSICION MODEM BA",
               r_ctrl_remoto AS "REPONER CTROL REMOTO", r_reubicar AS "REUBICAR DECO IPTV CONNECT",
               r_reparacion AS "REPARACION INTERNA", r_reponer_iptv AS "REPONER DECO IPTV WIRELESS"
        FROM posventas_fibra
    ) UNPIVOT (RESULTADO FOR ATRIBUTO IN ("CASA/EDIFICIO", "BASEPORTADD WIRELESS",
        "BASEPORTADD CONNECT", "DECOIPTVADD_INAL", "DECOIPTVADD_CONECT",
        "FIRSTDECODTH_FO_VERTICAL", "TRASLADO INTERNO", "REPOSICION MODEM BA",
        "REPONER CTROL REMOTO", "REUBICAR DECO IPTV CONNECT", "REPARACION INTERNA",
        "REPONER DECO IPTV WIRELESS"))
    UNION ALL
    SELECT * FROM (
        SELECT PET_ATIS, TIPO_DE_ORDEN, SUBTIPO_DE_ORDEN, MEDIO_DE_ACCESO, CIUDAD, DEPARTAMENTO,
               ACTUACION, EXTERNAL_ID, FECHA_DE_CIERRE_FINAL, NOMBRE_TECNICO, A_SMART_TV_CABLEADO,
               ANTENA, DECO_HD, DECO_IPTV, MODEM, BASEPORT, CABLE_UTP_W, SEGMENT,
               r_acometida AS "ACOMETIDA", r_caja AS "CAJA", r_decoadd AS "DECOADD",
               r_na AS "NA", r_strip AS "STRIP"
        FROM altas_cobre
    ) UNPIVOT (RESULTADO FOR ATRIBUTO IN ("ACOMETIDA", "CAJA", "DECOADD", "NA", "STRIP"))
    UNION ALL
    SELECT * FROM (
        SELECT PET_ATIS, TIPO_DE_ORDEN, SUBTIPO_DE_ORDEN, MEDIO_DE_ACCESO, CIUDAD, DEPARTAMENTO,
               ACTUACION, EXTERNAL_ID, FECHA_DE_CIERRE_FINAL, NOMBRE_TECNICO, A_SMART_TV_CABLEADO,
               ANTENA, DECO_HD, DECO_IPTV, MODEM, BASEPORT, CABLE_UTP_W, SEGMENT,
               r_caja AS "CAJA", r_decoadd AS "DECOADD", r_strip AS "STRIP", r_ip_d AS "IP_D",
               r_ip_t AS "IP_T", r_strip_vertical AS "STRIP VERTICAL",
               r_traslado_ba AS "TRASLADO INTERNO BA", r_traslado_tv AS "TRASLADO INTERNO TV",
               r_repo_modem AS "REPOSICION MODEM BA", r_ctrl_remoto AS "REPONER CTROL REMOTO"
        FROM posventas_cobre
    ) UNPIVOT (RESULTADO FOR ATRIBUTO IN ("CAJA", "DECOADD", "STRIP", "IP_D", "IP_T",
        "STRIP VERTICAL", "TRASLADO INTERNO BA", "TRASLADO INTERNO TV", "REPOSICION MODEM BA",
        "REPONER CTROL REMOTO"))
),
lines AS (
    SELECT r.PET_ATIS, r.TIPO_DE_ORDEN, r.SUBTIPO_DE_ORDEN, r.MEDIO_DE_ACCESO, r.CIUDAD,
           r.DEPARTAMENTO, r.ACTUACION, r.EXTERNAL_ID, r.FECHA_DE_CIERRE_FINAL, r.NOMBRE_TECNICO,
           r.A_SMART_TV_CABLEADO, r.ANTENA, r.DECO_HD, r.DECO_IPTV, r.MODEM, r.BASEPORT,
           r.CABLE_UTP_W, r.SEGMENT, r.ATRIBUTO, r.RESULTADO AS CANTIDAD, bar.PUNTOS,
           bar.VALOR_CLASE, coalesce(bar.PUNTOS, 0) * r.RESULTADO AS BAREMOS,
           coalesce(bar.PUNTOS, 0) * r.RESULTADO * bar.VALOR_CLASE AS FACTURA
    FROM results r
    LEFT JOIN bar ON r.MEDIO_DE_ACCESO = bar.MEDIO_DE_ACCESO
                 AND r.TIPO_DE_ORDEN = bar.TIPOORDENFINAL
                 AND r.SUBTIPO_DE_ORDEN = bar.SUBTIPOORDENFINAL
                 AND r.ATRIBUTO = bar.CONCEPTO
    WHERE r.RESULTADO > 0
)
SELECT * FROM lines
